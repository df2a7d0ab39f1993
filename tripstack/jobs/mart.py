"""Jobs of the serving mart: staging projection, full and incremental builds, declared tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstack.jobs.sql_parts import gold_from
from tripstack.operators import mart as mart_ops
from tripstack.operators.metrics import GOLD_COLUMNS
from tripstack.plans.mart import build_mart
from tripstack.session import new_workspace
from tripstack.sources.store import LayerStore
from tripstack.sources.tables import read_table


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_ops.staging_trips(read_table(spark, tables_dir, "silver_trips"))


def _stored_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zone_day_metrics").select(*GOLD_COLUMNS)


def staging_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed thirteen-column projection of the stored trip layer."""
    return _staging(spark, tables_dir)


STAGING_TRIPS_SQL = """
SELECT trip_id, pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone,
       try_cast(passenger_count AS INTEGER) AS passenger_count, trip_distance, fare_amount, tip_amount,
       revenue, trip_minutes, pickup_date, is_peak
FROM silver_trips"""


def daily_zone_mart_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart in full from the staging projection, write it and run its tests."""
    run = build_mart(spark, read_table(spark, tables_dir, "silver_trips"), new_workspace(spark, "mart-full"))
    return run.mart.select(*GOLD_COLUMNS)


DAILY_ZONE_MART_FULL_SQL = gold_from(f"({STAGING_TRIPS_SQL})", rounded=True, count_rows=True)


def mart_lookback_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows within 62 days before the stored mart's newest date."""
    rows = mart_ops.lookback_rows(_staging(spark, tables_dir), _stored_mart(spark, tables_dir))
    return rows.select("trip_id", "pickup_date", "pickup_zone")


_CUTOFF = "(SELECT coalesce(CAST(max(pickup_date) - INTERVAL 62 DAY AS DATE), DATE '1900-01-01') FROM zone_day_metrics)"

MART_LOOKBACK_ROWS_SQL = f"""
SELECT trip_id, pickup_date, pickup_zone FROM silver_trips WHERE pickup_date >= {_CUTOFF}"""


def daily_zone_mart_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored mart: re-aggregate the lookback, delete and insert by key, run the tests.

    Without a stored mart the build is a full one.
    """
    exists = LayerStore(spark, tables_dir).exists("zone_day_metrics.parquet")
    run = build_mart(
        spark,
        read_table(spark, tables_dir, "silver_trips"),
        new_workspace(spark, "mart-incremental"),
        stored=_stored_mart(spark, tables_dir) if exists else None,
    )
    return run.mart.select(*GOLD_COLUMNS)


DAILY_ZONE_MART_INCREMENTAL_SQL = f"""
WITH fresh AS (
{gold_from(f"silver_trips WHERE pickup_date >= {_CUTOFF}", rounded=True, count_rows=True)}
)
SELECT * FROM zone_day_metrics m
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.pickup_date = m.pickup_date AND f.pickup_zone = m.pickup_zone)
UNION ALL SELECT * FROM fresh"""


def mart_column_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight declared not-null, unique and grain tests over staging and the stored mart."""
    return mart_ops.mart_column_tests(_staging(spark, tables_dir), _stored_mart(spark, tables_dir))


MART_COLUMN_TESTS_SQL = """
WITH t AS (
  SELECT 'not_null_stg_trips_trip_id' AS test_name, (SELECT count(*) FROM silver_trips WHERE trip_id IS NULL) AS failures
  UNION ALL SELECT 'not_null_stg_trips_pickup_datetime', (SELECT count(*) FROM silver_trips WHERE pickup_datetime IS NULL)
  UNION ALL SELECT 'not_null_stg_trips_pickup_zone', (SELECT count(*) FROM silver_trips WHERE pickup_zone IS NULL)
  UNION ALL SELECT 'not_null_fct_daily_zone_trips_pickup_date', (SELECT count(*) FROM zone_day_metrics WHERE pickup_date IS NULL)
  UNION ALL SELECT 'not_null_fct_daily_zone_trips_pickup_zone', (SELECT count(*) FROM zone_day_metrics WHERE pickup_zone IS NULL)
  UNION ALL SELECT 'not_null_fct_daily_zone_trips_trip_count', (SELECT count(*) FROM zone_day_metrics WHERE trip_count IS NULL)
  UNION ALL SELECT 'unique_stg_trips_trip_id', (SELECT count(*) FROM (SELECT trip_id FROM silver_trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1))
  UNION ALL SELECT 'fct_daily_zone_trips_grain', (SELECT count(*) FROM (SELECT 1 FROM zone_day_metrics GROUP BY pickup_date, pickup_zone HAVING count(*) > 1))
)
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t"""


def mart_grain_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (pickup_date, pickup_zone) keys of the stored mart with their row counts."""
    return mart_ops.grain_violations(_stored_mart(spark, tables_dir))


MART_GRAIN_TEST_SQL = """
SELECT pickup_date, pickup_zone, CAST(count(*) AS BIGINT) AS row_count
FROM zone_day_metrics GROUP BY pickup_date, pickup_zone HAVING count(*) > 1"""


def silver_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip IDs stored more than once in the trip layer, with their counts."""
    return mart_ops.duplicate_keys(read_table(spark, tables_dir, "silver_trips"))


SILVER_DUPLICATE_IDS_SQL = """
SELECT trip_id, CAST(count(*) AS BIGINT) AS row_count
FROM silver_trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1"""


def mart_refresh_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the 62-day incremental refresh of the stored mart differs from a full rebuild."""
    return mart_ops.refresh_drift(_staging(spark, tables_dir), _stored_mart(spark, tables_dir))


MART_REFRESH_DRIFT_SQL = f"""
WITH staging AS ({STAGING_TRIPS_SQL}),
full_mart AS ({gold_from('staging', rounded=True, count_rows=True)}),
fresh AS ({gold_from(f"staging WHERE pickup_date >= {_CUTOFF}", rounded=True, count_rows=True)}),
incr_rows AS (
  SELECT * FROM zone_day_metrics m
  WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.pickup_date = m.pickup_date AND f.pickup_zone = m.pickup_zone)
  UNION ALL SELECT * FROM fresh
),
incr AS (
  SELECT pickup_date, pickup_zone, count(*) AS n, sum(trip_count) AS t, sum(total_revenue) AS r,
         max(avg_distance) AS distance, max(avg_trip_minutes) AS minutes, max(peak_trip_share) AS share
  FROM incr_rows GROUP BY pickup_date, pickup_zone
),
exact AS (
  SELECT pickup_date, pickup_zone, CASE WHEN count(revenue) = count(TRY_CAST(revenue AS DECIMAL(28, 6)))
         THEN sum(TRY_CAST(revenue AS DECIMAL(28, 6))) END AS er
  FROM staging GROUP BY pickup_date, pickup_zone
),
joined AS (
  SELECT e.er, coalesce(i.pickup_date, f.pickup_date) AS pickup_date,
         CASE WHEN i.n IS NOT NULL THEN i.pickup_zone ELSE f.pickup_zone END AS pickup_zone,
         i.n, i.t, i.r, i.distance, i.minutes, i.share, f.avg_distance AS fd, f.avg_trip_minutes AS fm,
         f.peak_trip_share AS fs, f.trip_count AS ft, f.total_revenue AS fr, f.trip_count IS NOT NULL AS in_full
  FROM incr i FULL JOIN full_mart f
    ON i.pickup_date IS NOT DISTINCT FROM f.pickup_date AND i.pickup_zone IS NOT DISTINCT FROM f.pickup_zone
  LEFT JOIN exact e
    ON e.pickup_date IS NOT DISTINCT FROM f.pickup_date AND e.pickup_zone IS NOT DISTINCT FROM f.pickup_zone
)
SELECT pickup_date, pickup_zone,
       CASE WHEN n IS NULL THEN 'missing_in_incremental' WHEN NOT in_full THEN 'stale_key'
            WHEN n > 1 THEN 'duplicate_rows' ELSE 'value_mismatch' END AS drift,
       CAST(coalesce(n, 0) AS BIGINT) AS incremental_rows, CAST(t AS BIGINT) AS incremental_trip_count,
       CAST(ft AS BIGINT) AS full_trip_count, r AS incremental_revenue, fr AS full_revenue
FROM joined
WHERE n IS NULL OR NOT in_full OR n > 1 OR t IS DISTINCT FROM ft
   OR coalesce(abs(TRY_CAST(r AS DECIMAL(28, 6)) - er) > 0.005, abs(r - fr) > 0.005, r IS DISTINCT FROM fr)
   OR coalesce(abs(distance - fd) > 0.015, distance IS DISTINCT FROM fd)
   OR coalesce(abs(minutes - fm) > 0.015, minutes IS DISTINCT FROM fm)
   OR coalesce(abs(share - fs) > 0.00015, share IS DISTINCT FROM fs)"""
