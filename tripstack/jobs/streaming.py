"""Streaming jobs: the loads run continuously over landing files, stopped and resumed once.

Each job reads its landed table as a file stream, interrupts the stream once
midway (as a crash would), restarts it from the same checkpoint and runs it
until it has caught up.  The result must equal an uninterrupted batch load.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tripstack.jobs.canonical import CANONICAL_GOLD_AFTER_LOAD_SQL
from tripstack.jobs.tlc import TLC_BRONZE_INGEST_SQL
from tripstack.operators import tlc
from tripstack.operators.metrics import GOLD_COLUMNS
from tripstack.plans import canonical_load as cl
from tripstack.plans import tlc_load as tl
from tripstack.session import new_workspace
from tripstack.sources.store import LayerStore
from tripstack.sources.tables import read_table
from tripstack.streaming.loads import canonical_batch_handler, run_until_caught_up, table_stream, tlc_archive_handler


class _Interrupt(RuntimeError):
    """Stops a stream midway to exercise restart from its checkpoint."""


def _interrupt_once(limit: int):
    state = {"applied": 0, "fired": False}

    def hook(_item) -> None:
        state["applied"] += 1
        if not state["fired"] and state["applied"] >= limit:
            state["fired"] = True
            raise _Interrupt("stream interrupted")

    return hook


def _run_with_restart(spark: SparkSession, stream_factory, handler_factory, checkpoint: str, stop_after: int) -> None:
    try:
        run_until_caught_up(stream_factory(), handler_factory(_interrupt_once(stop_after)), checkpoint)
    except (StreamingQueryException, _Interrupt):
        pass
    run_until_caught_up(stream_factory(), handler_factory(None), checkpoint)


def streaming_canonical_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after consuming the landed trip deliveries as a stream, with one stop and restart."""
    schema = read_table(spark, tables_dir, "trip_records").schema
    n = len(cl.deliveries(read_table(spark, tables_dir, "trip_records")))
    work = new_workspace(spark, "canonical-stream")
    loader = cl.CanonicalLoader(LayerStore(spark, f"{work}/store"))
    _run_with_restart(
        spark,
        lambda: table_stream(spark, tables_dir, "trip_records", schema),
        lambda hook: canonical_batch_handler(loader, hook, (n + 1) // 2),
        f"{work}/checkpoint",
        max(1, n // 2),
    )
    return loader.gold().select(*GOLD_COLUMNS)


def streaming_tlc_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row archive after consuming the landed raw files as a stream, with one stop and restart."""
    landed = read_table(spark, tables_dir, "tlc_records")
    n = len(tl.landed_files(landed))
    work = new_workspace(spark, "tlc-stream")
    loader = tl.TlcLoader(LayerStore(spark, f"{work}/store"))
    _run_with_restart(
        spark,
        lambda: table_stream(spark, tables_dir, "tlc_records", landed.schema),
        lambda hook: tlc_archive_handler(loader, hook, (n + 1) // 2),
        f"{work}/checkpoint",
        1,
    )
    return loader.archive().select(*tlc.ARCHIVE_COLUMNS)


STREAMING_CANONICAL_LOAD_SQL = CANONICAL_GOLD_AFTER_LOAD_SQL
STREAMING_TLC_BRONZE_SQL = TLC_BRONZE_INGEST_SQL
