"""The layer store: date-partitioned Silver and Gold, a raw archive and a run ledger.

All tables are Parquet under one root folder:

* ``silver``, ``gold``  - partitioned by ``pickup_date``; numbered versions of both
  are kept by :mod:`tripstack.sources.versions`.  The raw-file load instead overwrites
  only the dates it carries (dynamic partition overwrite).
* ``bronze``            - raw lines partitioned by ``batch_key``, the digest of a batch's content.
* ``ledger``            - the append-only run ledger: one row per attempt
  event, check result, run summary or archive entry.  Quality results, run
  summaries, attempts and the archive index are views over it, so a run adds
  its audit records in two appends (before and after publishing).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, TimestampType, _parse_datatype_string

UPSERT_TYPE = (
    "struct<incoming_bronze_rows: bigint, incoming_valid_unique_trips: bigint, "
    "incoming_filtered_or_duplicate_rows: bigint, new_trip_ids: bigint, existing_trip_ids_matched: bigint, "
    "matching_id_definition: string>"
)

LEDGER_SCHEMA = (
    "record_type string, attempt_id string, run_id string, recorded_utc timestamp, "
    "source_file string, arrived_at timestamp, status string, error_type string, "
    "affected_dates array<string>, "
    "check_name string, passed boolean, observed double, "
    "mode string, source_file_name string, source_byte_count bigint, batch_digest string, batch_key string, "
    "processing_duration_seconds double, bronze_batch_rows bigint, silver_rows bigint, gold_rows bigint, "
    "quality_checks_passed bigint, quality_checks_total bigint, date_partitions_refreshed bigint, "
    f"upsert {UPSERT_TYPE}"
)

# Ledger record types.
ATTEMPT = "attempt"
CHECK = "check"
SUMMARY = "summary"
ARCHIVE = "archive"

# Attempt statuses.
SUCCESS = "success"
FAILED = "failed"

LEDGER = "ledger"
VERSIONS = "versions"


def _instant(value: object, kind: DataType) -> object:
    """Collected timestamps are local times without a zone; give them one, so that Arrow stores the same instant."""
    return value.astimezone(dt.timezone.utc) if isinstance(kind, TimestampType) and value is not None else value


def literal_rows(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """A small frame of records handed to Spark as one Arrow table; missing keys are null."""
    st = _parse_datatype_string(schema)
    columns = {f.name: [_instant(r.get(f.name), f.dataType) for r in rows] for f in st.fields}
    return spark.createDataFrame(pa.Table.from_pydict(columns, schema=to_arrow_schema(st)))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """An empty frame of the given schema, planned JVM-side."""
    st = _parse_datatype_string(schema)
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])


class LayerStore:
    """Paths and read/write primitives of one store root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a stored table; a table not written yet reads as an empty typed frame."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
                raise
            return empty_frame(self.spark, schema)

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).limit(0).collect()
            return True
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e) \
                    and "UNABLE_TO_INFER_SCHEMA" not in str(e):
                raise
            return False

    def append(self, df: DataFrame, name: str, partition_by: Iterable[str] = ()) -> None:
        self._writer(df, partition_by).mode("append").parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by: Iterable[str] = ()) -> None:
        self._writer(df, partition_by).mode("overwrite").parquet(self.path(name))

    @staticmethod
    def _writer(df: DataFrame, partition_by: Iterable[str]):
        """Rebalance before writing: AQE merges small output partitions and splits skewed
        ones, so each table partition gets few files and a hot value is spread over tasks."""
        cols = list(partition_by)
        balanced = df.hint("rebalance", *cols) if cols else df.hint("rebalance")
        writer = balanced.write
        return writer.partitionBy(*cols) if cols else writer

    def publish_partitions(self, df: DataFrame, name: str, column: str, emptied: Iterable[str],
                           data_schema: str) -> None:
        """Dynamic overwrite of the ``column`` partitions ``df`` holds; clear the ``emptied`` values."""
        (
            df.hint("rebalance", column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(self.path(name))
        )
        for v in sorted(emptied):
            empty_frame(self.spark, data_schema).write.mode("overwrite").parquet(f"{self.path(name)}/{column}={v}")

    def publish_dates(self, df: DataFrame, name: str, emptied: Iterable[dt.date], data_schema: str) -> None:
        """Overwrite the date partitions ``df`` holds and clear the ``emptied`` dates.

        A cleared date keeps a folder with one schema-only file, so it reads as
        no rows; nothing outside the table's own partition folders is touched.
        """
        (
            df.hint("rebalance", "pickup_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("pickup_date")
            .parquet(self.path(name))
        )
        for d in sorted(emptied):
            if not data_schema:
                raise ValueError("clearing a date needs the table's data schema")
            empty = empty_frame(self.spark, data_schema)
            empty.write.mode("overwrite").parquet(f"{self.path(name)}/pickup_date={d.isoformat()}")

    def stage_by_key(self, df: DataFrame, name: str, key_columns: Sequence[str]) -> "StagedLanding":
        """Write landed rows once, partitioned by a hash of ``key_columns``.

        Each batch of a replay then reads only its own partition instead of
        filtering the whole landed table once per batch.
        """
        keyed = df.withColumn("_batch_hash", F.xxhash64(*key_columns))
        self.overwrite(keyed, name, ["_batch_hash"])
        return StagedLanding(self.spark.read.schema(keyed.schema).parquet(self.path(name)), tuple(key_columns))

    # -- run ledger --------------------------------------------------------------------
    def ledger(self) -> DataFrame:
        """Records of runs that changed nothing, and those stored with each published version."""
        published = self.read(VERSIONS, f"record struct<{LEDGER_SCHEMA}>").where("record IS NOT NULL").select("record.*")
        return self.read(LEDGER, LEDGER_SCHEMA).unionByName(published)

    def record(self, rows: Sequence[dict]) -> None:
        """Append ledger records in one write."""
        # A run adds at most a few dozen records: one file per append.
        literal_rows(self.spark, rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(LEDGER))

    def attempts(self) -> DataFrame:
        return self.ledger().filter(F.col("record_type") == ATTEMPT).select(
            "attempt_id", "run_id", F.col("recorded_utc").alias("run_utc"), "source_file", "arrived_at",
            "status", "error_type", "affected_dates",
        )

    def quality_results(self) -> DataFrame:
        return self.ledger().filter(F.col("record_type") == CHECK).select(
            "run_id", "check_name", "passed", "observed", F.col("recorded_utc").alias("checked_at_utc")
        )

    def run_summaries(self) -> DataFrame:
        return self.ledger().filter(F.col("record_type") == SUMMARY).select(
            "run_id", F.col("recorded_utc").alias("run_utc"), "mode", "source_file", "arrived_at",
            "source_file_name", "source_byte_count", "batch_digest", "processing_duration_seconds", "bronze_batch_rows",
            "silver_rows", "gold_rows", "quality_checks_passed", "quality_checks_total",
            "date_partitions_refreshed", "affected_dates", "upsert",
        )

    def archive_index(self) -> DataFrame:
        return self.ledger().filter(F.col("record_type") == ARCHIVE).select(
            "batch_key", "batch_digest", "source_file", "arrived_at",
            F.col("bronze_batch_rows").alias("raw_rows"),
        )


class StagedLanding:
    """Landed rows partitioned by batch key hash; :meth:`rows` prunes to one batch."""

    def __init__(self, df: DataFrame, key_columns: tuple[str, ...]):
        self.df = df
        self.key_columns = key_columns

    def rows(self, *key_values) -> DataFrame:
        probe = self.df.sparkSession.range(1).select(
            F.xxhash64(*[F.lit(v) for v in key_values]).alias("h")).first()["h"]
        cond = F.col("_batch_hash") == F.lit(probe)
        for c, v in zip(self.key_columns, key_values):
            cond = cond & (F.col(c) == F.lit(v))
        return self.df.filter(cond).drop("_batch_hash")


def date_list_filter(dates: Iterable[dt.date], keep: bool = True) -> Column:
    """A literal ``pickup_date IN (...)`` predicate; it prunes date partitions at the scan."""
    values = sorted(dates)
    cond = F.col("pickup_date").isin(values) if values else F.lit(False)
    return cond if keep else ~cond
