"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt

from tests.trips import batch, trip
from tripstack.functions import parse_decimal_text
from tripstack.jobs.trips import gold_refresh_for_dates
from tripstack.operators import clean, metrics


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_dedupe_limits_each_key_before_the_shuffle(spark):
    raw = batch(spark, [trip("A"), trip("A", fare="12")])
    p = plan(clean.clean_trips(raw))
    assert "WindowGroupLimit" in p
    assert "Python" not in p


def test_aggregates_combine_map_side(spark):
    trips = clean.clean_trips(batch(spark, [trip("A"), trip("B")]))
    p = plan(metrics.daily_zone_aggregate(trips))
    assert p.count("HashAggregate") >= 2 and "partial_" in p
    assert "Python" not in p


def test_a_filter_on_a_parsed_number_matches_its_text_at_most_twice(spark):
    raw = batch(spark, [trip("A")])
    p = plan(raw.where(parse_decimal_text("trip_distance") > 0).select("trip_id"))
    condition = next(line for line in p.splitlines() if "Filter" in line)
    assert condition.lower().count("regexp_") + condition.lower().count("rlike") <= 2


def test_gold_refresh_cleans_the_incoming_rows_once(spark, tmp_path):
    stored = clean.clean_trips(batch(spark, [trip("A", pickup="2025-01-07 09:00:00", dropoff="2025-01-07 09:10:00")]))
    stored.write.parquet(f"{tmp_path}/silver_trips.parquet")
    metrics.daily_zone_aggregate(stored).write.parquet(f"{tmp_path}/zone_day_metrics.parquet")
    batch(spark, [trip("A"), trip("B")]).write.parquet(f"{tmp_path}/trip_records.parquet")
    gold = gold_refresh_for_dates(spark, str(tmp_path))
    assert "WindowGroupLimit" not in plan(gold)
    assert [(r["pickup_date"].day, r["trip_count"]) for r in gold.collect()] == [(2, 2)]
