"""Taking loaded deliveries back: their trips return to what the remaining deliveries say.

The ledger knows which content each delivery had, and the archive keeps every content's lines. So the row that a trip
falls back to is found in the archive, without loading anything again. The corrected dates of both layers are published
as one new version. Withdrawn lines stay in the archive; :func:`archived_batches` marks them.

A trip layer that was adopted from elsewhere has no archived lines. Trips known only from there keep their rows, but one
that a withdrawn delivery replaced is removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.operators import clean, incremental, quality
from tripstack.plans.canonical_load import BRONZE, CanonicalLoader
from tripstack.sources.store import ATTEMPT, CHECK, SUCCESS, SUMMARY

#: Ledger record of a delivery that was taken back.
WITHDRAWAL = "withdrawal"
#: Table of the trips that withdrawals changed, one folder per run.
CHANGED = "withdrawn_trips"


def loaded_deliveries(loader: CanonicalLoader) -> DataFrame:
    """Every delivery ever loaded: its content, the version that last loaded it, and whether it is withdrawn since.

    A withdrawn delivery that is loaded again counts again.
    """
    records = loader.layers.versions().where("record IS NOT NULL").select("version", "record.*")
    loaded = F.when((F.col("record_type") == SUMMARY) & F.col("batch_digest").isNotNull(), F.col("version"))
    taken_back = F.when(F.col("record_type") == WITHDRAWAL, F.col("version"))
    return records.groupBy("source_file", "arrived_at").agg(
        F.max_by("batch_digest", loaded).alias("batch_key"), F.max(loaded).alias("loaded"), F.max(taken_back).alias("_taken_back"),
    ).where("loaded IS NOT NULL").select(
        "source_file", "arrived_at", "batch_key", "loaded", F.coalesce(F.col("_taken_back") > F.col("loaded"), F.lit(False)).alias("withdrawn"),
    )


def archived_batches(loader: CanonicalLoader) -> DataFrame:
    """The archive index; ``withdrawn`` is true where every delivery of the content is withdrawn."""
    state = loaded_deliveries(loader).groupBy("batch_key").agg(F.min("withdrawn").alias("withdrawn"))
    return loader.archive_index().join(state, "batch_key", "left")


def _fallbacks(loader: CanonicalLoader, withdrawn: Column) -> DataFrame:
    """Trips whose stored row came from a delivery now ``withdrawn``, with the row of the latest remaining one.

    ``old_date`` is the date they are stored under; ``restored`` is null where no delivery has the trip.
    """
    deliveries = loaded_deliveries(loader).where("NOT withdrawn").withColumn("_out", F.coalesce(withdrawn, F.lit(False)))
    stays = F.when(~F.col("_out"), F.col("loaded"))
    contents = deliveries.groupBy("batch_key").agg(
        F.max("loaded").alias("_last"), F.max(stays).alias("_last_kept"), F.max_by("source_file", stays).alias("_file"),
        F.max("_out").alias("_suspect"),
    )
    kept = [f for f in loader.options.kept_columns.split(", ") if f and f.split()[0] != "source_file"]
    texts = [f"{c} string" for c in (*clean.REQUIRED_COLUMNS, "payment_type")]
    lines = loader.store.read(BRONZE, ", ".join(["line_no long", *texts, *kept, "batch_key string"]))
    # One row a content. Only lines of trips that a withdrawn delivery names are parsed.
    contents = F.broadcast(contents)
    suspects = lines.join(contents.where("_suspect"), "batch_key", "left_semi").select("trip_id").distinct()
    names = [f.split()[0] for f in kept]
    valid = clean.coerce_trip_records(lines.join(suspects, "trip_id", "left_semi"), carry=["batch_key", *names]).where(clean.is_valid_trip())
    row = F.struct(F.col("_file").alias("source_file"), *[c for c in valid.columns if c not in ("trip_id", "batch_key", "line_no")])
    # A delivery's last line of a trip counts, so lines compare by delivery, then by line.
    per_trip = valid.join(contents, "batch_key").groupBy("trip_id").agg(
        F.max("_last").alias("_source"), F.max("_last_kept").alias("_next"),
        F.max_by(F.to_date("pickup_datetime"), F.struct("_last", "line_no")).alias("old_date"),
        F.max_by(row, F.when(F.col("_last_kept").isNotNull(), F.struct("_last_kept", "line_no"))).alias("restored"),
    )
    return per_trip.where("_next IS NULL OR _next < _source").select("trip_id", "old_date", "restored")


def withdraw(loader: CanonicalLoader, deliveries: Column) -> str:
    """Take back the loaded deliveries that a condition on ``source_file`` and ``arrived_at`` selects; returns the run's ID.

    Deliveries withdrawn before are left out, so a repeated call changes no trip. The layers may end empty. Every
    other quality check must hold, or nothing is published.
    """
    run_id, attempt_id, started = str(uuid.uuid4()), uuid.uuid4().hex, time.monotonic()
    selected = loaded_deliveries(loader).where(~F.col("withdrawn") & deliveries).select("source_file", "arrived_at", "batch_key").collect()
    table = f"{CHANGED}/run_id={run_id}"
    loader.store.overwrite(_fallbacks(loader, deliveries), table)
    changed = loader.spark.read.parquet(loader.store.path(table))
    returning = changed.where("restored IS NOT NULL").select("trip_id", "restored.*")
    rows = clean.with_trip_features(returning).select(*clean.SILVER_COLUMNS, *loader.kept_columns)
    counts = changed.agg(
        F.count(F.lit(1)).alias("trips"), F.count("restored").alias("restored"), F.collect_set("old_date").alias("old_dates"),
        F.collect_set(F.to_date("restored.pickup_datetime")).alias("new_dates"),
    ).first()
    affected = set(counts["old_dates"]) | set(counts["new_dates"])
    parts, stats, total = loader.write_dates(affected, changed.select("trip_id"), rows) if affected else ({}, [], loader.layers.totals())

    common = dict(attempt_id=attempt_id, run_id=run_id, recorded_utc=loader.options.clock())
    checks = [c for c in quality.checks_from_stats(counts["trips"], total) if not c["check_name"].endswith("_nonempty")]
    failed = sorted(c["check_name"] for c in checks if not c["passed"])
    if failed:
        loader.store.record([dict(common, record_type=CHECK, **c) for c in checks])
        loader.refuse(None, None, quality.QualityGateError.__name__)
        raise quality.QualityGateError(f"quality checks failed: {failed}")
    dates = sorted(d.isoformat() for d in affected)
    summary = dict(
        common, record_type=SUMMARY, mode=WITHDRAWAL, processing_duration_seconds=round(time.monotonic() - started, 4),
        bronze_batch_rows=counts["trips"], silver_rows=total["silver_rows"], gold_rows=total["gold_rows"],
        quality_checks_passed=len(checks), quality_checks_total=len(checks), date_partitions_refreshed=len(dates), affected_dates=dates,
        upsert=dict(
            incoming_bronze_rows=counts["trips"], incoming_valid_unique_trips=counts["restored"],
            incoming_filtered_or_duplicate_rows=counts["trips"] - counts["restored"], new_trip_ids=0,
            existing_trip_ids_matched=counts["restored"], matching_id_definition=incremental.MATCHING_ID_DEFINITION,
        ),
    )
    marks = [dict(common, record_type=WITHDRAWAL, **d.asDict()) for d in selected]
    success = dict(common, record_type=ATTEMPT, status=SUCCESS, affected_dates=dates)
    loader.layers.publish(affected, stats, parts, [*marks, *[dict(common, record_type=CHECK, **c) for c in checks], summary, success])
    return run_id


def changed_trips(loader: CanonicalLoader, run_id: str) -> DataFrame:
    """The trips that a withdrawal changed: ``trip_id``, ``old_date`` and the ``restored`` row, null if removed."""
    return loader.spark.read.parquet(loader.store.path(f"{CHANGED}/run_id={run_id}"))
