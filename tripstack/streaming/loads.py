"""Continuous loads with restartable progress (file source + ``foreachBatch``).

New landed files are read by a Parquet file stream whose progress lives in a
checkpoint folder.  Each micro-batch is split into deliveries (canonical) or
files (raw-file archive), applied in landing order with the same batch code as
the one-shot loads.  Exactly-once holds end to end: a micro-batch replayed
after a crash skips deliveries the run ledger records as finished, and the
archive merge adds only content it does not hold yet. A delivery whose rows arrive in
two micro-batches stops the stream with an error, so that no row is lost unnoticed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripstack.operators import clean
from tripstack.plans import canonical_load as cl
from tripstack.plans import tlc_load as tl
from tripstack.plans.grouped_load import load_together
from tripstack.sources.tables import supported_suffix


def landed_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet",
                  files_per_trigger: int = 1) -> DataFrame:
    """A stream of rows from Parquet files landing in ``folder`` (whole files per micro-batch).

    Each delivery must lie in one file.
    """
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """A stream over a landed table, stored as one file or as a folder of part files.

    A delivery may be spread over part files, so each micro-batch takes all that have landed.
    """
    # A file source takes folders and patterns; this pattern matches the table's path alone.
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


class SplitDeliveryError(RuntimeError):
    """More rows of a delivery arrived after it had been applied."""


def _check_whole(batch: DataFrame, done: DataFrame) -> None:
    """Fail if a finished delivery comes again with other rows than before."""
    key = ["source_file", "arrived_at"]
    again = batch.join(done, key, "left_semi")
    now = cl.profile_coerced(clean.coerce_trip_records(cl.with_content_hashes(again), carry=("_h1", "_h2", "_bytes")), *key)
    before = done.withColumnRenamed("batch_digest", "_before")
    # A file refused for its suffix may well hold valid rows.
    changed = F.when(F.col("_before").isNull(), supported_suffix(F.col("source_file")) & (F.col("valid_rows") > 0)).otherwise(F.col("batch_digest") != F.col("_before"))
    for r in now.join(before, key).where(changed).take(1):
        raise SplitDeliveryError(f"delivery {r['source_file']} of {r['arrived_at']} arrived in parts")


def canonical_batch_handler(loader: cl.CanonicalLoader, after_delivery: Callable[[tuple], None] | None = None,
                            deliveries_at_once: int | None = None):
    """A ``foreachBatch`` function applying the deliveries of a micro-batch in arrival order.

    All are applied in one run, or at most ``deliveries_at_once``; ``after_delivery`` is called for each of them afterwards.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _check_whole(batch, cl.finished_deliveries(loader))
            waiting = cl.open_deliveries(loader, batch)
            size = deliveries_at_once or max(1, len(waiting))
            for start in range(0, len(waiting), size):
                load_together(loader, batch, waiting[start:start + size])
                for delivery in waiting[start:start + size] if after_delivery else ():
                    after_delivery(delivery)
        finally:
            batch.unpersist()

    return apply


def tlc_archive_handler(loader: tl.TlcLoader, after_merge: Callable[[list[str]], None] | None = None, files_at_once: int | None = None):
    """A ``foreachBatch`` function merging the files of a micro-batch into the archive in landing order.

    All are merged together, or at most ``files_at_once``; ``after_merge`` gets the names of those just merged.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            files = tl.landed_files(batch)
            size = files_at_once or max(1, len(files))
            for start in range(0, len(files), size):
                merged = files[start:start + size]
                loader.merge_archive(batch.where(F.col("source_file").isin(merged)), F.col("source_file"))
                if after_merge:
                    after_merge(merged)
        finally:
            batch.unpersist()

    return apply


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Process everything landed so far, then stop; progress is kept in ``checkpoint``."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
