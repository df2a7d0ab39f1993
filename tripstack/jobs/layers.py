"""Jobs over the stored trip layer and daily aggregate as a whole: order, check counts, versions and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.jobs.canonical import run_canonical_load
from tripstack.jobs.sql_parts import COERCED_TRIP_RECORDS, clean_from
from tripstack.operators import clean, ordering, quality, zones
from tripstack.operators.metrics import GOLD_COLUMNS
from tripstack.session import new_workspace
from tripstack.sources.tables import read_table
from tripstack.sources.versions import version_sizes


def ordered_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both layers written in reading order, and the place of every row in it."""
    folder = new_workspace(spark, "ordered")
    silver = ordering.write_in_order(read_table(spark, tables_dir, "silver_trips"), ordering.silver_order(), f"{folder}/silver")
    gold = ordering.write_in_order(read_table(spark, tables_dir, "zone_day_metrics"), ordering.gold_order(), f"{folder}/gold")
    return silver.select(F.lit("silver").alias("layer"), "position", F.col("trip_id").alias("row_key"), "pickup_date").union(
        gold.select(F.lit("gold"), "position", "pickup_zone", "pickup_date"))


ORDERED_LAYERS_SQL = """
SELECT 'silver' AS layer, rank() OVER (ORDER BY pickup_datetime NULLS LAST, trip_id) AS position, trip_id AS row_key, pickup_date
FROM silver_trips
UNION ALL
SELECT 'gold', rank() OVER (ORDER BY pickup_date, trip_count DESC NULLS LAST, pickup_zone), pickup_zone, pickup_date
FROM zone_day_metrics"""


def partition_check_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date, the counts from which a load decides its checks."""
    return quality.partition_check_stats(read_table(spark, tables_dir, "silver_trips"),
                                         read_table(spark, tables_dir, "zone_day_metrics"))


PARTITION_CHECK_STATS_SQL = """
WITH owner AS (SELECT trip_id, min(coalesce(pickup_date, DATE '9999-12-31')) AS d FROM silver_trips GROUP BY trip_id),
owned AS (SELECT d, count(*) AS ids FROM owner GROUP BY d),
s AS (
  SELECT coalesce(pickup_date, DATE '9999-12-31') AS d, count(*) AS n, count(*) FILTER (trip_distance <= 0) AS dist,
         count(*) FILTER (trip_minutes <= 0) AS mins, count(*) FILTER (trip_distance IS NULL OR isnan(trip_distance))
         + count(*) FILTER (trip_minutes IS NULL OR isnan(trip_minutes)) AS miss,
         count(*) FILTER (pickup_zone IS NULL) + count(*) FILTER (dropoff_zone IS NULL) AS z, sum(revenue) AS r
  FROM silver_trips GROUP BY d),
g AS (
  SELECT coalesce(pickup_date, DATE '9999-12-31') AS d, count(*) AS n, count(*) - count(DISTINCT coalesce(pickup_zone, chr(1))) AS extra,
         sum(trip_count) AS t, sum(total_revenue) AS r, count(*) FILTER (trip_count IS NULL)
         + count(*) FILTER (NOT coalesce(isfinite(total_revenue), false)) + count(*) FILTER (NOT coalesce(isfinite(avg_distance), false))
         + count(*) FILTER (NOT coalesce(isfinite(avg_trip_minutes), false))
         + count(*) FILTER (NOT coalesce(isfinite(peak_trip_share), false)) AS bad
  FROM zone_day_metrics GROUP BY d)
SELECT nullif(d, DATE '9999-12-31') AS pickup_date, coalesce(s.n, 0) AS silver_rows, coalesce(s.n, 0) - coalesce(ids, 0) AS surplus_trip_rows,
       coalesce(dist, 0) AS nonpositive_distance, coalesce(mins, 0) AS nonpositive_duration, coalesce(miss, 0) AS missing_measures,
       coalesce(z, 0) AS missing_zones, coalesce(s.r, 0.0) AS silver_revenue, coalesce(g.n, 0) AS gold_rows,
       coalesce(extra, 0) AS surplus_gold_rows, CAST(coalesce(t, 0) AS BIGINT) AS gold_trips, coalesce(g.r, 0.0) AS gold_revenue,
       coalesce(bad, 0) AS nonfinite_metrics
FROM s FULL JOIN g USING (d) LEFT JOIN owned USING (d)"""


def published_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that the incremental load published, with the sizes of both layers read back from its files."""
    return version_sizes(run_canonical_load(spark, tables_dir, "versions").layers)


def conformed_zone_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily zone metrics with all spellings of a zone's name brought together; the mapping is written beside."""
    folder = new_workspace(spark, "zone-names")
    trips = clean.clean_trips(read_table(spark, tables_dir, "trip_records"))
    trips.write.parquet(f"{folder}/trips")
    trips = spark.read.schema(clean.SILVER_SCHEMA).parquet(f"{folder}/trips")
    zones.zone_names(trips).write.parquet(f"{folder}/names")
    names = spark.read.schema("spelling string, pickup_zone string, trips long").parquet(f"{folder}/names")
    return zones.conformed_zone_metrics(trips, names).select(*GOLD_COLUMNS, "spellings")


def _folded(name: str) -> str:
    """DuckDB expression for a zone name without case, encoding and white-space differences."""
    return f"trim(regexp_replace(lower(nfc_normalize({name})), '[\\s\\x{{85}}\\p{{Z}}]+', ' ', 'g'))"


CONFORMED_ZONE_METRICS_SQL = f"""
WITH {COERCED_TRIP_RECORDS}, silver AS ({clean_from('flagged')}),
s AS (SELECT pickup_zone AS spelling, {_folded('pickup_zone')} AS k, count(*) AS n FROM silver GROUP BY ALL),
b AS (SELECT k, spelling AS name FROM s QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, spelling) = 1)
SELECT pickup_date, name AS pickup_zone, count(*) AS trip_count, sum(revenue) AS total_revenue, avg(trip_distance) AS avg_distance,
       avg(trip_minutes) AS avg_trip_minutes, avg(CAST(is_peak AS DOUBLE)) AS peak_trip_share, count(DISTINCT pickup_zone) AS spellings
FROM silver JOIN b ON b.k = {_folded('pickup_zone')} GROUP BY pickup_date, name"""


def zone_demand_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of every zone and day against the usual level of that weekday."""
    return zones.demand_gaps(read_table(spark, tables_dir, "silver_trips"))


ZONE_DEMAND_GAPS_SQL = """
WITH t AS (SELECT pickup_zone, pickup_date, count(*) AS n FROM silver_trips WHERE pickup_zone IS NOT NULL AND pickup_date IS NOT NULL GROUP BY ALL),
z AS (SELECT pickup_zone, min(pickup_date) AS first FROM t GROUP BY pickup_zone),
d AS (SELECT pickup_zone, first, CAST(unnest(generate_series(first, (SELECT max(pickup_date) FROM t), INTERVAL 1 DAY)) AS DATE) AS pickup_date FROM z),
f AS (SELECT d.*, coalesce(n, 0) AS n FROM d LEFT JOIN t USING (pickup_zone, pickup_date)),
c AS (SELECT a.pickup_zone, a.pickup_date, a.n AS trips, count(b.n) AS weeks, median(b.n) AS usual
      FROM f a LEFT JOIN f b ON b.pickup_zone = a.pickup_zone AND a.pickup_date - b.pickup_date IN (7, 14, 21, 28) GROUP BY ALL)
SELECT pickup_zone, pickup_date, trips, CAST(weeks AS INTEGER) AS weeks_compared, usual AS usual_trips, trips - usual AS deviation FROM c"""
