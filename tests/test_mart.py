"""The serving mart: first build, empty input, the lookback's edge and drift of any metric."""

import datetime as dt

from pyspark.sql import functions as F

from tests.trips import batch, trip
from tripstack.jobs import mart as mart_jobs
from tripstack.operators import clean, mart
from tripstack.plans.mart import build_mart
from tripstack.session import new_workspace


def silver(spark):
    return clean.clean_trips(batch(spark, [trip("A"), trip("B", zone="Zone C")]))


def test_refresh_without_a_stored_mart_builds_it_in_full(spark):
    folder = new_workspace(spark, "test-mart")
    silver(spark).write.parquet(f"{folder}/silver_trips.parquet")
    assert mart_jobs.daily_zone_mart_incremental(spark, folder).count() == 2


def test_empty_trip_layer_gives_an_empty_mart(spark):
    run = build_mart(spark, silver(spark).limit(0), new_workspace(spark, "test-mart"))
    assert run.mart.count() == 0 and run.tests.where("passed").count() == 8


def test_lookback_takes_day_62_and_leaves_day_63(spark):
    newest = dt.date(2025, 3, 31)
    staging = mart.staging_trips(silver(spark))
    stored = mart.mart_aggregate(staging).withColumn("pickup_date", F.lit(newest))
    for days, kept in ((62, 2), (63, 0)):
        rows = staging.withColumn("pickup_date", F.lit(newest - dt.timedelta(days=days)))
        assert mart.lookback_rows(rows, stored).count() == kept


def test_drift_reports_a_change_of_any_metric(spark):
    staging = mart.staging_trips(silver(spark))
    stored = mart.mart_aggregate(staging)
    # A newer stored date puts the trips outside the lookback, so their stored rows stay as they are.
    later = stored.limit(1).withColumn("pickup_date", F.lit(dt.date(2025, 12, 31)))
    for metric in ("trip_count", "total_revenue", "avg_distance", "avg_trip_minutes", "peak_trip_share"):
        changed = stored.withColumn(metric, F.col(metric) + 1).unionByName(later)
        drift = mart.refresh_drift(staging, changed).groupBy("drift").count().collect()
        assert {r["drift"]: r["count"] for r in drift} == {"value_mismatch": 2, "stale_key": 1}, metric


def test_drift_reports_revenue_that_is_one_cent_off(spark):
    staging = mart.staging_trips(silver(spark))
    stored = mart.mart_aggregate(staging)
    later = stored.limit(1).withColumn("pickup_date", F.lit(dt.date(2025, 12, 31)))
    for cents, wrong in ((0, 0), (1, 2)):
        changed = stored.withColumn("total_revenue", F.col("total_revenue") + cents / 100).unionByName(later)
        assert mart.refresh_drift(staging, changed).where("drift = 'value_mismatch'").count() == wrong
