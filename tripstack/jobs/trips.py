"""Jobs over raw canonical trip rows: typing, cleaning, admission, direct aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstack.jobs.sql_parts import ADMISSION, COERCED_TRIP_RECORDS, clean_from, gold_from
from tripstack.operators import clean, incremental, metrics
from tripstack.session import new_workspace
from tripstack.sources.tables import read_table


def coerce_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw trip row typed; unparseable or non-finite values become null."""
    return clean.coerce_trip_records(read_table(spark, tables_dir, "trip_records"))


COERCE_TRIP_RECORDS_SQL = f"""
WITH {COERCED_TRIP_RECORDS}
SELECT source_file, arrived_at, line_no, trip_id, pickup_datetime, dropoff_datetime, pickup_zone,
       dropoff_zone, passenger_count, trip_distance, fare_amount, tip_amount, payment_type
FROM coerced"""


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean trip per ID: the last valid raw row in arrival order, with derived features."""
    return clean.clean_trips(read_table(spark, tables_dir, "trip_records"))


CLEAN_TRIPS_SQL = f"""
WITH {COERCED_TRIP_RECORDS}
{clean_from('flagged')}"""


def admit_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: row counts and whether the loader accepts it."""
    return clean.admit_batches(read_table(spark, tables_dir, "trip_records"))


ADMIT_BATCHES_SQL = f"""
WITH {COERCED_TRIP_RECORDS}, {ADMISSION}
SELECT source_file, arrived_at, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(valid_rows AS BIGINT) AS valid_rows,
       reason IS NULL AS admitted, reason
FROM admission"""


def daily_zone_trip_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded daily zone metrics straight from all raw rows cleaned as one input."""
    trips = clean.clean_trips(read_table(spark, tables_dir, "trip_records"))
    return metrics.daily_zone_aggregate(trips, rounded=True).select(*metrics.GOLD_COLUMNS)


DAILY_ZONE_TRIP_METRICS_SQL = f"""
WITH {COERCED_TRIP_RECORDS}, clean AS ({clean_from('flagged')})
{gold_from('clean', rounded=True)}"""


def _incoming_and_current(spark: SparkSession, tables_dir: str):
    raw = read_table(spark, tables_dir, "trip_records")
    return raw, clean.clean_trips(raw), read_table(spark, tables_dir, "silver_trips")


def silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trips merged with all raw rows cleaned as one incoming batch."""
    _, incoming, current = _incoming_and_current(spark, tables_dir)
    return incremental.upsert(clean.conform_silver(current), incoming)


SILVER_UPSERT_SQL = f"""
WITH {COERCED_TRIP_RECORDS}, incoming AS ({clean_from('flagged')})
SELECT s.* FROM silver_trips s WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.trip_id = s.trip_id)
UNION ALL
SELECT * FROM incoming"""


def affected_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates an upsert of all raw rows into the stored trips touches."""
    _, incoming, current = _incoming_and_current(spark, tables_dir)
    return incremental.affected_dates(current, incoming)


AFFECTED_DATES_SQL = f"""
WITH {COERCED_TRIP_RECORDS}, incoming AS ({clean_from('flagged')})
SELECT DISTINCT pickup_date FROM (
  SELECT pickup_date FROM incoming
  UNION ALL
  SELECT s.pickup_date FROM silver_trips s WHERE s.trip_id IN (SELECT trip_id FROM incoming)
) WHERE pickup_date IS NOT NULL"""


def gold_refresh_for_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Gold with the touched dates recomputed from the upserted trips.

    The cleaned rows are written once and read back, as both the upsert and the dates need them.
    """
    _, incoming, current = _incoming_and_current(spark, tables_dir)
    path = f"{new_workspace(spark, 'gold-refresh')}/incoming"
    incoming.write.parquet(path)
    incoming = spark.read.schema(clean.SILVER_SCHEMA).parquet(path)
    merged = incremental.upsert(clean.conform_silver(current), incoming)
    dates = incremental.affected_dates(current, incoming)
    gold = read_table(spark, tables_dir, "zone_day_metrics")
    return incremental.refresh_gold(gold, merged, dates)


GOLD_REFRESH_FOR_DATES_SQL = f"""
WITH {COERCED_TRIP_RECORDS}, incoming AS ({clean_from('flagged')}),
merged AS (
  SELECT s.* FROM silver_trips s WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.trip_id = s.trip_id)
  UNION ALL SELECT * FROM incoming
),
dates AS (
  SELECT DISTINCT pickup_date FROM (
    SELECT pickup_date FROM incoming
    UNION ALL SELECT s.pickup_date FROM silver_trips s WHERE s.trip_id IN (SELECT trip_id FROM incoming)
  ) WHERE pickup_date IS NOT NULL
),
touched AS (SELECT * FROM merged WHERE pickup_date IN (SELECT pickup_date FROM dates))
SELECT * FROM zone_day_metrics g WHERE NOT EXISTS (SELECT 1 FROM dates d WHERE d.pickup_date = g.pickup_date)
UNION ALL
{gold_from('touched', rounded=False, drop_null_keys=True)}"""


def upsert_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input rows, valid unique trips, filtered rows, new and matched IDs of one upsert."""
    raw, incoming, current = _incoming_and_current(spark, tables_dir)
    return incremental.upsert_accounting(raw, current, incoming)


UPSERT_ACCOUNTING_SQL = f"""
WITH {COERCED_TRIP_RECORDS}, incoming AS ({clean_from('flagged')}),
ids AS (SELECT DISTINCT trip_id FROM incoming),
stored AS (SELECT DISTINCT trip_id FROM silver_trips WHERE trip_id IS NOT NULL)
SELECT CAST((SELECT count(*) FROM trip_records) AS BIGINT) AS incoming_bronze_rows,
       CAST((SELECT count(*) FROM ids) AS BIGINT) AS incoming_valid_unique_trips,
       CAST((SELECT count(*) FROM trip_records) - (SELECT count(*) FROM ids) AS BIGINT) AS incoming_filtered_or_duplicate_rows,
       CAST((SELECT count(*) FROM ids WHERE trip_id NOT IN (SELECT trip_id FROM stored)) AS BIGINT) AS new_trip_ids,
       CAST((SELECT count(*) FROM ids WHERE trip_id IN (SELECT trip_id FROM stored)) AS BIGINT) AS existing_trip_ids_matched,
       '{incremental.MATCHING_ID_DEFINITION}' AS matching_id_definition"""
