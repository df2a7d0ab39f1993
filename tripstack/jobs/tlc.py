"""Jobs of the raw-file (yellow-cab style) profile, replayed over landed files.

Loads start from an empty store in a fresh folder under the session's
checkpoint root and apply the files of ``tlc_records`` in landing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.jobs.sql_parts import half_up
from tripstack.operators import tlc
from tripstack.plans import tlc_load as tl
from tripstack.session import new_workspace
from tripstack.sources.store import LayerStore
from tripstack.sources.tables import read_table


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tlc_records")


def run_tlc_load(spark: SparkSession, tables_dir: str, label: str = "tlc-load") -> tl.TlcLoader:
    """Load every landed file into a new store and return its loader."""
    loader = tl.TlcLoader(LayerStore(spark, new_workspace(spark, label)))
    tl.replay(loader, _landed(spark, tables_dir))
    return loader


def tlc_source_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month label of each landed file, from the first yyyy-MM in its path."""
    return tl.source_months(_landed(spark, tables_dir))


TLC_SOURCE_MONTH_SQL = r"""
SELECT DISTINCT source_file, regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month FROM tlc_records"""


def tlc_trip_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed identity of each distinct vendor, time and location combination."""
    return tlc.trip_keys(_landed(spark, tables_dir))


_KEY_SQL = """sha256(concat_ws('|', coalesce(CAST(VendorID AS VARCHAR), '<null>'),
    coalesce(CAST(tpep_pickup_datetime AS VARCHAR), '<null>'), coalesce(CAST(tpep_dropoff_datetime AS VARCHAR), '<null>'),
    coalesce(CAST(PULocationID AS VARCHAR), '<null>'), coalesce(CAST(DOLocationID AS VARCHAR), '<null>')))"""

TLC_TRIP_KEY_SQL = f"""
SELECT *, {_KEY_SQL} AS trip_id FROM (
  SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID FROM tlc_records)"""


def tlc_record_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row with its content hash over all source columns (the archive key)."""
    c = tlc.with_record_hash(tlc.conform(_landed(spark, tables_dir)))
    return c.select("source_file", "landed_at", *tlc.KEY_COLUMNS, "record_hash")


_CANDIDATES_SQL = f"""
typed AS (
  SELECT source_file, landed_at, {_KEY_SQL} AS trip_id,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
         CASE WHEN isfinite(passenger_count) THEN CAST(trunc(passenger_count) AS INTEGER) END AS passenger_count,
         CASE WHEN isfinite(trip_distance) THEN trip_distance END AS trip_distance,
         CASE WHEN isfinite(fare_amount) THEN fare_amount END AS fare_amount,
         CASE WHEN isfinite(tip_amount) THEN tip_amount END AS tip_amount
  FROM tlc_records
),
valid AS (
  SELECT * FROM typed WHERE pickup_datetime IS NOT NULL AND dropoff_datetime > pickup_datetime
    AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND trip_distance > 0 AND fare_amount >= 0
),
candidates AS (
  SELECT trip_id, source_file, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS source_month,
         pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, passenger_count,
         trip_distance, fare_amount, tip_amount,
         (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS trip_minutes,
         fare_amount + coalesce(tip_amount, 0.0) AS revenue,
         CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(CASE WHEN hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18, 19) THEN 1 ELSE 0 END AS INTEGER) AS is_peak
  FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY landed_at DESC, source_file DESC, fare_amount DESC,
                                 tip_amount DESC NULLS LAST, trip_distance DESC, passenger_count DESC NULLS LAST) AS rn
    FROM valid) WHERE rn = 1
)"""


def tlc_silver_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips of all raw rows, one per hashed key, from the latest-landed file."""
    return tlc.silver_candidates(_landed(spark, tables_dir))


TLC_SILVER_CANDIDATES_SQL = f"WITH {_CANDIDATES_SQL} SELECT * FROM candidates"


def _gold_sql(source: str) -> str:
    return f"""
SELECT pickup_date, pickup_location_id, CAST(count(*) AS BIGINT) AS trip_count,
       {half_up('sum(revenue)', 2)} AS total_revenue, {half_up('avg(trip_distance)', 2)} AS avg_distance,
       {half_up('avg(trip_minutes)', 2)} AS avg_trip_minutes,
       {half_up('avg(CAST(is_peak AS DOUBLE))', 4)} AS peak_trip_share
FROM {source} GROUP BY pickup_date, pickup_location_id"""


def tlc_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The insert-only row archive after loading every file's rows in landing order."""
    landed = _landed(spark, tables_dir)
    loader = tl.TlcLoader(LayerStore(spark, new_workspace(spark, "tlc-bronze")))
    loader.merge_archive(landed, F.col("source_file"))
    return loader.archive().select(*tlc.ARCHIVE_COLUMNS)


_SOURCE_COLS = ", ".join(tlc.SOURCE_COLUMNS)

TLC_BRONZE_INGEST_SQL = f"""
SELECT source_file, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS source_month, landed_at AS ingested_at,
       {_SOURCE_COLS}
FROM (SELECT *, row_number() OVER (PARTITION BY {_SOURCE_COLS} ORDER BY landed_at, source_file) AS rn FROM tlc_records)
WHERE rn = 1"""


def tlc_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final hashed-key trip layer after loading every file in landing order."""
    return run_tlc_load(spark, tables_dir).silver()


TLC_BATCH_LOAD_SQL = TLC_SILVER_CANDIDATES_SQL


def tlc_gold_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final daily location aggregate kept by the per-file load."""
    return run_tlc_load(spark, tables_dir).gold()


TLC_GOLD_AFTER_LOAD_SQL = f"WITH {_CANDIDATES_SQL} {_gold_sql('candidates')}"


_FILE_ORDER_SQL = """
files AS (SELECT source_file, row_number() OVER (ORDER BY min(landed_at), source_file) AS ord
          FROM tlc_records GROUP BY source_file)"""

_PER_FILE_SQL = f"""
per_file AS (
  SELECT f.source_file, f.ord,
    (SELECT count(*) FROM (SELECT DISTINCT {_SOURCE_COLS} FROM tlc_records t JOIN files g USING (source_file)
                           WHERE g.ord <= f.ord)) AS bronze_rows,
    (SELECT count(DISTINCT trip_id) FROM valid v JOIN files g USING (source_file) WHERE g.ord <= f.ord) AS silver_rows,
    (SELECT count(*) FROM (SELECT DISTINCT CAST(pickup_datetime AS DATE), pickup_location_id
                           FROM valid v JOIN files g USING (source_file) WHERE g.ord <= f.ord)) AS gold_rows,
    (SELECT count(DISTINCT CAST(pickup_datetime AS DATE)) FROM valid v WHERE v.source_file = f.source_file) AS dates
  FROM files f
)"""


def tlc_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run-log row per loaded file with cumulative layer sizes."""
    return run_tlc_load(spark, tables_dir, "tlc-run-log").run_log().select(
        F.col("source_path").alias("source_file"), "bronze_rows", "silver_rows", "gold_rows",
        "date_partitions_refreshed", "quality_checks_passed", "quality_checks_total", "status",
    )


TLC_RUN_LOG_SQL = f"""
WITH {_CANDIDATES_SQL}, {_FILE_ORDER_SQL}, {_PER_FILE_SQL}
SELECT source_file, CAST(bronze_rows AS BIGINT) AS bronze_rows, CAST(silver_rows AS BIGINT) AS silver_rows,
       CAST(gold_rows AS BIGINT) AS gold_rows, CAST(dates AS BIGINT) AS date_partitions_refreshed,
       CAST(8 AS BIGINT) AS quality_checks_passed, CAST(8 AS BIGINT) AS quality_checks_total, 'SUCCEEDED' AS status
FROM per_file"""


def tlc_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight checks recorded after each loaded file."""
    return run_tlc_load(spark, tables_dir, "tlc-checks").checks().select(
        "source_file", "check_name", "passed", "observed"
    )


TLC_QUALITY_CHECKS_SQL = f"""
WITH {_CANDIDATES_SQL}, {_FILE_ORDER_SQL}, {_PER_FILE_SQL},
names AS (SELECT * FROM (VALUES ('bronze_nonempty'), ('silver_nonempty'), ('trip_id_complete'), ('trip_id_unique'),
  ('positive_distance'), ('positive_duration'), ('locations_complete'), ('gold_grain_unique')) v(check_name))
SELECT p.source_file, n.check_name,
       CASE n.check_name WHEN 'bronze_nonempty' THEN bronze_rows > 0 WHEN 'silver_nonempty' THEN silver_rows > 0
            ELSE true END AS passed,
       CAST(CASE n.check_name WHEN 'bronze_nonempty' THEN bronze_rows WHEN 'silver_nonempty' THEN silver_rows
            ELSE 0 END AS BIGINT) AS observed
FROM per_file p, names n"""


def tlc_rerun_idempotence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after loading every file a second time."""
    loader = run_tlc_load(spark, tables_dir, "tlc-rerun")
    tl.replay(loader, _landed(spark, tables_dir))
    return loader.gold()


TLC_RERUN_IDEMPOTENCE_SQL = TLC_GOLD_AFTER_LOAD_SQL


def tlc_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after two interrupted runs, each rerun from its file.

    The first file's run stops before any write (its source is missing at that
    moment); the run of the file with the most rows stops after the archive
    merge and before the trip layer.  Each is rerun from that file.
    """
    landed = _landed(spark, tables_dir)
    sizes = tl.file_sizes(landed)
    files = list(sizes)
    largest = max(files, key=lambda f: (sizes[f], f))
    state = {"file": None}

    def stop_after_archive(step: str) -> None:
        if step == "archived" and state["file"] == largest and not state.get("stopped"):
            state["stopped"] = True
            raise tl.StopRequested(f"stopped after archiving {largest}")

    loader = tl.TlcLoader(LayerStore(spark, new_workspace(spark, "tlc-restart")),
                          tl.TlcOptions(stop_hook=stop_after_archive))
    first, at = tl.file_rows(landed, files[0]), files.index(largest)
    try:
        loader.load_file(first, files[0], source_exists=False)
    except tl.SourceMissingError:
        pass
    tl.replay(loader, landed, files[:at])
    state["file"] = largest
    try:
        loader.load_file(tl.file_rows(landed, largest), largest)
    except tl.StopRequested:
        tl.replay(loader, landed, files[at:])
    return loader.gold()


TLC_RESTART_AFTER_STOP_SQL = TLC_GOLD_AFTER_LOAD_SQL


def tlc_silver_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per source month in the loaded trip layer."""
    return tl.silver_by_month(run_tlc_load(spark, tables_dir, "tlc-by-month").silver())


TLC_SILVER_BY_MONTH_SQL = f"""
WITH {_CANDIDATES_SQL} SELECT source_month, CAST(count(*) AS BIGINT) AS trips FROM candidates GROUP BY source_month"""


def tlc_late_month_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layer sizes after each month when older months arrive late, and the trips each month has in the end."""
    loader = tl.TlcLoader(LayerStore(spark, new_workspace(spark, "tlc-months")))
    tl.load_by_month(loader, _landed(spark, tables_dir))
    final = tl.silver_by_month(loader.silver()).withColumnRenamed("trips", "final_trips")
    log = loader.run_log().select(
        F.col("source_path").alias("source_month"), "bronze_rows", "silver_rows", "gold_rows", "date_partitions_refreshed"
    )
    return log.join(final, "source_month", "left").fillna(0, ["final_trips"])
