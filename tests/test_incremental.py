"""Incremental canonical load: late data, corrections, reruns, refusals and restarts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.trips import T0, batch, trip
from tripstack.operators import clean, metrics, quality
from tripstack.operators.metrics import GOLD_COLUMNS


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def gold_rows(ld):
    return sorted(tuple(r) for r in ld.gold().collect())


def full_rebuild(spark, batches):
    rows = batches[0]
    for b in batches[1:]:
        rows = rows.unionByName(b)
    admitted = clean.admit_batches(rows).filter("admitted").select("source_file", "arrived_at")
    silver = clean.clean_trips(rows.join(admitted, ["source_file", "arrived_at"], "left_semi"))
    return sorted(tuple(r) for r in metrics.daily_zone_aggregate(silver, drop_null_keys=True)
                  .select(*GOLD_COLUMNS).collect())


def test_checks_detect_injected_faults(spark):
    b = batch(spark, [trip("A", fare="10"), trip("B", fare="15", tip="3")])
    silver = clean.clean_trips(b)
    gold = metrics.daily_zone_aggregate(silver, drop_null_keys=True).select(*GOLD_COLUMNS)
    ok = {r["check_name"]: r["passed"] for r in quality.cross_layer_quality_checks(b, silver, gold).collect()}
    assert all(ok.values()) and len(ok) == 10
    bad = gold.withColumn("total_revenue", F.col("total_revenue") + 4).withColumn("trip_count", F.col("trip_count") + 3)
    res = {r["check_name"]: r for r in quality.cross_layer_quality_checks(b, silver, bad).collect()}
    assert not res["gold_revenue_reconciled"]["passed"] and res["gold_revenue_reconciled"]["observed"] == 4.0
    assert not res["gold_trip_counts_reconciled"]["passed"] and res["gold_trip_counts_reconciled"]["observed"] == 3.0
    dup = {r["check_name"]: r["passed"] for r in quality.cross_layer_quality_checks(b, silver, gold.unionByName(gold)).collect()}
    assert not dup["gold_grain_unique"]
    gate = quality.quality_gate(quality.cross_layer_quality_checks(b, silver, bad)).first()
    assert not gate["gate_passed"]
    assert gate["failed_checks"] == ["gold_revenue_reconciled", "gold_trip_counts_reconciled"]
