"""Jobs over the stored trip layer and daily zone aggregate: aggregates, report measures, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstack.jobs.sql_parts import gold_from, half_up
from tripstack.operators import metrics, quality
from tripstack.operators.clean import conform_silver
from tripstack.sources.tables import read_table


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_silver(read_table(spark, tables_dir, "silver_trips"))


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zone_day_metrics").select(*metrics.GOLD_COLUMNS)


def gold_daily_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded daily zone aggregate of the stored trips; rows with a null date or zone left out."""
    agg = metrics.daily_zone_aggregate(_silver(spark, tables_dir), drop_null_keys=True)
    return agg.select(*metrics.GOLD_COLUMNS)


GOLD_DAILY_ZONE_SQL = gold_from("silver_trips", rounded=False, drop_null_keys=True)


def gold_daily_zone_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily zone aggregate at serving precision; null dates or zones form their own groups."""
    agg = metrics.daily_zone_aggregate(_silver(spark, tables_dir), rounded=True)
    return agg.select(*metrics.GOLD_COLUMNS)


GOLD_DAILY_ZONE_ROUNDED_SQL = gold_from("silver_trips", rounded=True)


def operations_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline cards: trips, revenue, revenue per trip, weighted distance and peak share."""
    return metrics.operations_overview(_gold(spark, tables_dir))


def _measures_sql(group: str = "", extra_select: str = "") -> str:
    by = f"GROUP BY {group}" if group else ""
    lead = f"{extra_select}, " if extra_select else ""
    return f"""
SELECT {lead}trips, revenue,
       CASE WHEN trips <> 0 THEN revenue / trips END AS revenue_per_trip,
       CASE WHEN trips <> 0 THEN dist_w / trips END AS avg_distance,
       CASE WHEN trips <> 0 THEN peak_w / trips END AS peak_trip_share
FROM (
  SELECT {lead}CAST(sum(trip_count) AS BIGINT) AS trips, sum(total_revenue) AS revenue,
         sum(avg_distance * trip_count) AS dist_w, sum(peak_trip_share * trip_count) AS peak_w
  FROM (SELECT *, strftime(pickup_date, '%Y-%m') AS pickup_month FROM zone_day_metrics) {by}
)"""


OPERATIONS_OVERVIEW_SQL = _measures_sql()


def monthly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline measures per calendar month of pickup (yyyy-MM)."""
    return metrics.monthly_overview(_gold(spark, tables_dir))


MONTHLY_OVERVIEW_SQL = _measures_sql("pickup_month", "pickup_month")


def daily_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and trip-weighted peak share per pickup date."""
    return metrics.daily_patterns(_gold(spark, tables_dir))


DAILY_PATTERNS_SQL = f"""
SELECT pickup_date, trips, peak_trip_share FROM ({_measures_sql('pickup_date', 'pickup_date')})"""


def zone_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue, revenue per trip and weighted distance per pickup zone."""
    return metrics.zone_performance(_gold(spark, tables_dir))


ZONE_PERFORMANCE_SQL = f"""
SELECT pickup_zone, trips, revenue, revenue_per_trip, avg_distance
FROM ({_measures_sql('pickup_zone', 'pickup_zone')})"""


def top_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten zones with the most trips, ranked."""
    return metrics.top_zones(_gold(spark, tables_dir))


TOP_ZONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC NULLS LAST, pickup_zone ASC) AS INTEGER) AS rank,
       pickup_zone, trips
FROM ({ZONE_PERFORMANCE_SQL})
ORDER BY trips DESC NULLS LAST, pickup_zone ASC LIMIT 10"""


def latest_gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty newest aggregate rows, busiest first within a date."""
    return metrics.latest_gold_rows(_gold(spark, tables_dir))


LATEST_GOLD_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pickup_date DESC, trip_count DESC NULLS LAST, pickup_zone ASC) AS INTEGER)
         AS position, *
FROM zone_day_metrics
ORDER BY pickup_date DESC, trip_count DESC NULLS LAST, pickup_zone ASC LIMIT 20"""


def silver_operations_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline measures straight from the stored trip rows."""
    return metrics.silver_operations_overview(_silver(spark, tables_dir))


SILVER_OPERATIONS_OVERVIEW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trips, sum(revenue) AS revenue,
       CASE WHEN count(*) <> 0 THEN sum(revenue) / count(*) END AS revenue_per_trip,
       avg(trip_distance) AS avg_distance, avg(CAST(is_peak AS DOUBLE)) AS peak_trip_share
FROM silver_trips"""


def baseline_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six checks over all raw trip rows and the stored trip layer."""
    raw = read_table(spark, tables_dir, "trip_records")
    return quality.baseline_quality_checks(raw, _silver(spark, tables_dir))


_SILVER_CHECK_STATS = """
r AS (SELECT count(*) AS raw_rows FROM trip_records),
s AS (
  SELECT count(*) AS silver_rows,
         count(DISTINCT trip_id) + max(CASE WHEN trip_id IS NULL THEN 1 ELSE 0 END) AS distinct_ids,
         count(*) FILTER (WHERE trip_distance <= 0) AS dist_obs,
         count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance) OR NOT trip_distance > 0) AS dist_fail,
         count(*) FILTER (WHERE trip_minutes <= 0) AS min_obs,
         count(*) FILTER (WHERE trip_minutes IS NULL OR isnan(trip_minutes) OR NOT trip_minutes > 0) AS min_fail,
         count(*) FILTER (WHERE pickup_zone IS NULL) + count(*) FILTER (WHERE dropoff_zone IS NULL) AS zone_nulls,
         coalesce(sum(revenue), 0.0) AS srev
  FROM silver_trips
)"""

_BASELINE_ROWS = """
SELECT 'bronze_nonempty' AS check_name, raw_rows > 0 AS passed, CAST(raw_rows AS DOUBLE) AS observed FROM r
UNION ALL SELECT 'silver_nonempty', silver_rows > 0, CAST(silver_rows AS DOUBLE) FROM s
UNION ALL SELECT 'trip_id_unique', silver_rows - distinct_ids = 0, CAST(silver_rows - distinct_ids AS DOUBLE) FROM s
UNION ALL SELECT 'positive_distance', dist_fail = 0, CAST(dist_obs AS DOUBLE) FROM s
UNION ALL SELECT 'positive_duration', min_fail = 0, CAST(min_obs AS DOUBLE) FROM s
UNION ALL SELECT 'zones_complete', zone_nulls = 0, CAST(zone_nulls AS DOUBLE) FROM s"""

BASELINE_QUALITY_CHECKS_SQL = f"WITH {_SILVER_CHECK_STATS}{_BASELINE_ROWS}"


def cross_layer_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten checks: the baseline six plus the stored aggregate's grain, reconciliation and finiteness."""
    raw = read_table(spark, tables_dir, "trip_records")
    return quality.cross_layer_quality_checks(raw, _silver(spark, tables_dir), _gold(spark, tables_dir))


_GOLD_CHECK_STATS = """
g AS (
  SELECT count(*) AS gold_rows, count(DISTINCT (pickup_date, pickup_zone)) AS distinct_keys,
         coalesce(sum(trip_count), 0) AS gtrips, coalesce(sum(total_revenue), 0.0) AS grev,
         count(*) FILTER (WHERE trip_count IS NULL)
         + count(*) FILTER (WHERE total_revenue IS NULL OR isnan(total_revenue) OR isinf(total_revenue))
         + count(*) FILTER (WHERE avg_distance IS NULL OR isnan(avg_distance) OR isinf(avg_distance))
         + count(*) FILTER (WHERE avg_trip_minutes IS NULL OR isnan(avg_trip_minutes) OR isinf(avg_trip_minutes))
         + count(*) FILTER (WHERE peak_trip_share IS NULL OR isnan(peak_trip_share) OR isinf(peak_trip_share)) AS bad_cells
  FROM zone_day_metrics
)"""

_CROSS_ROWS = f"""
UNION ALL SELECT 'gold_grain_unique', gold_rows - distinct_keys = 0, CAST(gold_rows - distinct_keys AS DOUBLE) FROM g
UNION ALL SELECT 'gold_trip_counts_reconciled', gtrips - silver_rows = 0, CAST(gtrips - silver_rows AS DOUBLE) FROM g, s
UNION ALL SELECT 'gold_revenue_reconciled',
       coalesce(isfinite(grev) AND isfinite(srev) AND abs(grev - srev) <= 1e-8 * greatest(1.0, abs(grev), abs(srev)), false),
       CASE WHEN isfinite(grev - srev) THEN {half_up("(grev - srev)", 6)} ELSE grev - srev END FROM g, s
UNION ALL SELECT 'gold_metrics_finite', bad_cells = 0, CAST(bad_cells AS DOUBLE) FROM g"""

CROSS_LAYER_QUALITY_CHECKS_SQL = f"WITH {_SILVER_CHECK_STATS}, {_GOLD_CHECK_STATS}{_BASELINE_ROWS}{_CROSS_ROWS}"


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every cross-layer check passed, with the sorted names of the failures."""
    return quality.quality_gate(cross_layer_quality_checks(spark, tables_dir))


QUALITY_GATE_SQL = f"""
WITH checks AS ({CROSS_LAYER_QUALITY_CHECKS_SQL})
SELECT coalesce(bool_and(coalesce(passed, false)), true) AS gate_passed,
       coalesce(list_sort(list(check_name) FILTER (WHERE NOT coalesce(passed, false))), []) AS failed_checks
FROM checks"""
