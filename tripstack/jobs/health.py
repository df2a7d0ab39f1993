"""Jobs that report on the health of stored layers and audit tables.

Report time and thresholds are parameters; the defaults below are the
report settings these jobs run with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.jobs.sql_parts import half_up
from tripstack.operators import health
from tripstack.operators.clean import SILVER_SCHEMA, conform_silver
from tripstack.operators.metrics import GOLD_COLUMNS, GOLD_SCHEMA
from tripstack.sources.store import UPSERT_TYPE, empty_frame
from tripstack.sources.tables import read_table, read_table_if_present

# Report time and staleness thresholds of the health jobs.
REPORT_TIME = dt.datetime(2025, 5, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
MAX_DATA_AGE_DAYS = 30
MAX_RUN_AGE_HOURS = 24


def _zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def batch_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored run summary: input, valid, rejected and layer counts, and whether they add up."""
    return health.batch_accounting(read_table(spark, tables_dir, "run_summaries"))


BATCH_ACCOUNTING_SQL = """
SELECT run_id, bronze_batch_rows AS last_bronze_batch_rows,
       upsert.incoming_valid_unique_trips AS last_valid_unique_trips,
       upsert.incoming_filtered_or_duplicate_rows AS last_rejected_or_duplicate_rows,
       silver_rows AS persisted_silver_rows, gold_rows AS persisted_gold_rows,
       CASE WHEN upsert IS NOT NULL THEN upsert.incoming_filtered_or_duplicate_rows
            + upsert.incoming_valid_unique_trips = bronze_batch_rows END AS reconciles
FROM run_summaries"""


def snapshot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, key nulls, surplus keys and the aggregate's trip total of the stored layers."""
    return health.snapshot_profile(read_table(spark, tables_dir, "silver_trips"),
                                   read_table(spark, tables_dir, "zone_day_metrics"))


SNAPSHOT_PROFILE_SQL = """
WITH s AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE trip_id IS NULL) AS a,
         count(*) FILTER (WHERE pickup_datetime IS NULL) AS b, count(*) FILTER (WHERE pickup_zone IS NULL) AS c,
         count(*) FILTER (WHERE dropoff_zone IS NULL) AS d,
         count(DISTINCT trip_id) + max(CASE WHEN trip_id IS NULL THEN 1 ELSE 0 END) AS ids
  FROM silver_trips),
g AS (
  SELECT count(*) AS n, count(DISTINCT (pickup_date, pickup_zone)) AS keys, sum(trip_count) AS t,
         count(*) FILTER (WHERE trip_count IS NULL) AS nulls
  FROM zone_day_metrics)
SELECT CAST(s.n AS BIGINT) AS silver_rows_observed, CAST(g.n AS BIGINT) AS gold_rows_observed,
       CAST(a AS BIGINT) AS null_trip_id, CAST(b AS BIGINT) AS null_pickup_datetime,
       CAST(c AS BIGINT) AS null_pickup_zone, CAST(d AS BIGINT) AS null_dropoff_zone,
       CAST(s.n - coalesce(ids, 0) AS BIGINT) AS silver_duplicate_trip_ids,
       CAST(g.n - keys AS BIGINT) AS gold_duplicate_daily_zone_keys,
       CAST(CASE WHEN nulls = 0 THEN t END AS BIGINT) AS gold_trip_count_sum
FROM s, g"""


def snapshot_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored aggregate trip total against the trip layer, and layer sizes against the latest summary."""
    return health.snapshot_reconciliation(
        read_table(spark, tables_dir, "silver_trips"),
        read_table(spark, tables_dir, "zone_day_metrics"),
        read_table(spark, tables_dir, "run_summaries"),
    )


_LATEST_SUMMARY = "(SELECT * FROM run_summaries ORDER BY run_utc DESC, run_id DESC LIMIT 1)"

SNAPSHOT_RECONCILIATION_SQL = f"""
WITH s AS (SELECT count(*) AS n FROM silver_trips),
g AS (SELECT count(*) AS n, count(*) FILTER (WHERE trip_count IS NULL OR trip_count < 0) AS bad,
             coalesce(sum(trip_count), 0) AS t FROM zone_day_metrics),
l AS (SELECT silver_rows, gold_rows FROM {_LATEST_SUMMARY})
SELECT g.bad = 0 AS gold_counts_valid,
       CASE WHEN g.bad = 0 THEN g.t = s.n END AS gold_matches_silver,
       (SELECT s.n = silver_rows FROM l) AS silver_matches_summary,
       (SELECT g.n = gold_rows FROM l) AS gold_matches_summary
FROM s, g"""


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest pickup date of the trip layer and its age at report time."""
    return health.data_freshness(read_table(spark, tables_dir, "silver_trips"), REPORT_TIME, MAX_DATA_AGE_DAYS)


DATA_FRESHNESS_SQL = f"""
WITH a AS (SELECT count(*) AS n, count(*) FILTER (WHERE pickup_datetime IS NULL) AS inv,
                  CAST(max(pickup_datetime) AS DATE) AS newest FROM silver_trips),
b AS (SELECT *, CASE WHEN n > 0 AND inv = 0 THEN newest END AS nd FROM a)
SELECT CAST(inv AS BIGINT) AS invalid_pickup_rows, nd AS newest_pickup_date,
       CAST(DATE '{REPORT_TIME.date()}' - nd AS INTEGER) AS age_days,
       DATE '{REPORT_TIME.date()}' - nd < 0 AS future_warning,
       DATE '{REPORT_TIME.date()}' - nd > {MAX_DATA_AGE_DAYS} AS stale_warning
FROM b"""


def run_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours since the latest successful run and its recorded duration."""
    return health.run_freshness(read_table(spark, tables_dir, "run_summaries"), REPORT_TIME, MAX_RUN_AGE_HOURS)


RUN_FRESHNESS_SQL = f"""
WITH l AS {_LATEST_SUMMARY},
a AS (SELECT run_id, {half_up(f"((epoch_us(TIMESTAMPTZ '{REPORT_TIME.isoformat()}') - epoch_us(run_utc)) / 3.6e9)", 3)} AS age,
             processing_duration_seconds AS d FROM l)
SELECT run_id, age AS run_age_hours, age > {MAX_RUN_AGE_HOURS} AS stale_warning,
       CASE WHEN isfinite(d) AND d >= 0 THEN {half_up('d', 3)} END AS duration_seconds,
       d IS NULL AS duration_missing,
       coalesce(NOT isfinite(d) OR d < 0, false) AS duration_invalid
FROM a"""


_LATEST_QUALITY = """(SELECT * FROM quality_results WHERE run_id IN (
  SELECT run_id FROM quality_results WHERE checked_at_utc = (SELECT max(checked_at_utc) FROM quality_results)))"""


def quality_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks, passed checks and pass rate of the latest stored quality run."""
    return health.quality_pass_rate(read_table(spark, tables_dir, "quality_results"))


QUALITY_PASS_RATE_SQL = f"""
SELECT max(run_id) AS latest_run_id, CAST(count(*) AS BIGINT) AS quality_checks,
       CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed_checks,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE passed) / count(*) END AS quality_pass_rate
FROM {_LATEST_QUALITY}"""


def quality_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored check row of the latest quality run."""
    return health.quality_detail(read_table(spark, tables_dir, "quality_results"))


QUALITY_DETAIL_SQL = f"SELECT run_id, check_name, passed, observed, checked_at_utc FROM {_LATEST_QUALITY}"


def quality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures, pass rate, longest failing streak and current failure of every named check."""
    return health.quality_history(read_table(spark, tables_dir, "quality_results"))


QUALITY_HISTORY_SQL = """
WITH r AS (SELECT run_id, max(checked_at_utc) AS t FROM quality_results GROUP BY run_id),
c AS (SELECT check_name, run_id, bool_or(passed IS NOT TRUE) AS bad FROM quality_results GROUP BY ALL),
o AS (SELECT c.*, t, row_number() OVER (PARTITION BY check_name ORDER BY t, run_id) AS i,
             count(*) OVER (PARTITION BY check_name) AS n FROM c JOIN r USING (run_id)),
e AS (SELECT a.check_name, a.i, a.t, coalesce(min(b.i), max(a.n) + 1) - a.i AS len, max(a.n) AS n
      FROM o a LEFT JOIN o b ON b.check_name = a.check_name AND b.i > a.i AND NOT b.bad WHERE a.bad GROUP BY a.check_name, a.i, a.t)
SELECT check_name, count(*) AS runs, count(*) FILTER (bad) AS failed_runs, count(*) FILTER (NOT bad) / count(*) AS pass_rate,
       CAST(coalesce((SELECT max(len) FROM e WHERE e.check_name = o.check_name), 0) AS BIGINT) AS longest_failing_streak,
       arg_max(run_id, i) FILTER (bad) AS last_failed_run,
       (SELECT min(e.t) FROM e WHERE e.check_name = o.check_name AND e.i + e.len = e.n + 1) AS failing_since
FROM o GROUP BY check_name"""


def quality_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, passes and failed names of the latest quality run against the latest summary."""
    return health.quality_rollup(read_table(spark, tables_dir, "quality_results"),
                                 read_table(spark, tables_dir, "run_summaries"))


QUALITY_ROLLUP_SQL = f"""
WITH q AS (
  SELECT max(run_id) AS run_id, count(*) AS t, count(*) FILTER (WHERE passed) AS p,
         count(*) FILTER (WHERE passed IS NULL) AS inv,
         coalesce(list_sort(list(check_name) FILTER (WHERE passed = false)), []) AS failed
  FROM {_LATEST_QUALITY}),
l AS (SELECT quality_checks_total, quality_checks_passed FROM {_LATEST_SUMMARY})
SELECT run_id, CAST(t AS BIGINT) AS checks_total, CAST(p AS BIGINT) AS checks_passed,
       CAST(inv AS BIGINT) AS invalid_flags, failed AS failed_check_names,
       (SELECT t = quality_checks_total AND p = quality_checks_passed FROM l) AS totals_match_summary
FROM q"""


def latest_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest run attempt, its error class and whether it predates the latest summary."""
    return health.latest_attempt(read_table(spark, tables_dir, "run_attempts"),
                                 read_table(spark, tables_dir, "run_summaries"))


LATEST_ATTEMPT_SQL = f"""
WITH a AS (SELECT * FROM run_attempts ORDER BY run_utc DESC LIMIT 1),
b AS (SELECT a.*, (SELECT a.run_utc < run_utc FROM {_LATEST_SUMMARY}) AS predates FROM a)
SELECT run_utc AS attempt_utc, status, CASE WHEN status = 'failed' THEN error_type END AS error_type,
       status IN ('success', 'failed') AS status_valid, predates AS predates_summary,
       status = 'success' AND NOT coalesce(predates, false) AS attempt_is_fresh
FROM b"""


def audit_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed audit records, one row per violation."""
    return health.audit_validation(
        read_table(spark, tables_dir, "run_summaries"),
        read_table(spark, tables_dir, "quality_results"),
        read_table(spark, tables_dir, "run_attempts"),
        _zone(spark),
    )


AUDIT_VALIDATION_SQL = """
SELECT 'run_summaries' AS table_name, run_id AS record, 'negative_count' AS rule FROM run_summaries
WHERE coalesce(bronze_batch_rows < 0, false) OR coalesce(silver_rows < 0, false) OR coalesce(gold_rows < 0, false)
   OR coalesce(upsert.incoming_valid_unique_trips < 0, false)
   OR coalesce(upsert.incoming_filtered_or_duplicate_rows < 0, false)
UNION ALL SELECT 'run_summaries', run_id, 'missing_upsert' FROM run_summaries WHERE upsert IS NULL
UNION ALL SELECT 'run_summaries', run_id, 'invalid_duration' FROM run_summaries
WHERE processing_duration_seconds IS NOT NULL AND (NOT isfinite(processing_duration_seconds) OR processing_duration_seconds < 0)
UNION ALL SELECT 'quality_results', run_id, 'invalid_pass_flag' FROM quality_results WHERE passed IS NULL
UNION ALL SELECT 'run_attempts', strftime(run_utc AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), 'invalid_status'
FROM run_attempts WHERE NOT coalesce(status IN ('success', 'failed'), false)"""


# What the report reads of each table; a missing one counts as an empty table of this form.
REPORTED_TABLES = {
    "silver_trips": SILVER_SCHEMA,
    "zone_day_metrics": GOLD_SCHEMA,
    "quality_results": "run_id string, check_name string, passed boolean, observed double, checked_at_utc timestamp",
    "run_summaries": "run_id string, run_utc timestamp, bronze_batch_rows bigint, silver_rows bigint, gold_rows bigint, "
    "quality_checks_total bigint, quality_checks_passed bigint, processing_duration_seconds double, "
    f"upsert {UPSERT_TYPE}",
    "run_attempts": "run_utc timestamp, status string, error_type string",
}


def stored_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame | None]:
    """The tables of a deployment that the health report covers, None for each that does not exist."""
    return {name: read_table_if_present(spark, tables_dir, name) for name in REPORTED_TABLES}


def report_on(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """The health record of a deployment of which some, or all, tables may be missing."""
    found = {name: empty_frame(spark, REPORTED_TABLES[name]) if df is None else df for name, df in tables.items()}
    return health.health_report(
        conform_silver(found["silver_trips"]), found["zone_day_metrics"].select(*GOLD_COLUMNS),
        found["quality_results"], found["run_summaries"], found["run_attempts"],
        now=REPORT_TIME, session_zone=_zone(spark), max_data_age_days=MAX_DATA_AGE_DAYS, max_run_age_hours=MAX_RUN_AGE_HOURS,
        missing_tables=[name for name, df in tables.items() if df is None],
    )


def report_overview(report: DataFrame) -> DataFrame:
    """The headline figures of a health record. Layer sizes are null unless both layers exist."""
    both = ~F.arrays_overlap("missing_tables", F.array(F.lit("silver_trips"), F.lit("zone_day_metrics")))
    status = F.col("status")
    return report.select(
        "missing_tables",
        F.when(status == "failing", "failed_validation").when(status == "healthy", "passed").otherwise(status).alias("status"),
        F.when(both, F.col("layers.silver_rows_observed")).alias("silver_rows"),
        F.when(both, F.col("layers.gold_rows_observed")).alias("gold_rows"),
        "checks.checks_total", "checks.checks_passed", F.col("run.run_id").alias("last_run_id"),
        F.col("attempt.attempt_utc").alias("last_attempt_utc"),
    )


def health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested health record over the stored layers, checks, summaries and attempts, missing ones named."""
    return report_on(spark, stored_tables(spark, tables_dir))
