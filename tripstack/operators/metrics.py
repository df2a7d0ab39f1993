"""Daily zone aggregates, weighted report measures and top-k views.

The aggregates group trips by pickup date and zone (or location); the
report measures read an aggregate back and weight each row's means by its
trip count, so that they equal plain trip means on an unrounded aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions import round_half_away

GOLD_SCHEMA = (
    "pickup_date date, pickup_zone string, trip_count bigint, total_revenue double, "
    "avg_distance double, avg_trip_minutes double, peak_trip_share double"
)
GOLD_COLUMNS = tuple(f.split()[0] for f in GOLD_SCHEMA.split(", "))
METRIC_COLUMNS = GOLD_COLUMNS[2:]

# Serving precision: money and means to 2 places, peak share to 4 (half away from zero).
SERVING_ROUNDING = {"total_revenue": 2, "avg_distance": 2, "avg_trip_minutes": 2, "peak_trip_share": 4}


def daily_zone_aggregate(
    trips: DataFrame,
    *,
    zone: str = "pickup_zone",
    count_rows: bool = False,
    drop_null_keys: bool = False,
    rounded: bool = False,
) -> DataFrame:
    """Trips, revenue, mean distance, mean minutes and peak share per (pickup_date, zone).

    ``count_rows`` counts every row (the mart's ``count(*)``); otherwise rows with
    a non-null ``trip_id``.  ``drop_null_keys`` leaves out rows with a null date or
    zone; otherwise nulls form their own group.  Partial aggregation runs before
    the shuffle, so a zone holding a large share of trips costs one row per task.
    """
    src = trips
    if drop_null_keys:
        src = src.filter(F.col("pickup_date").isNotNull() & F.col(zone).isNotNull())
    trip_count = F.count(F.lit(1)) if count_rows else F.count("trip_id")
    agg = src.groupBy("pickup_date", zone).agg(
        trip_count.cast("long").alias("trip_count"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_minutes").alias("avg_trip_minutes"),
        F.avg(F.col("is_peak").cast("double")).alias("peak_trip_share"),
    )
    if rounded:
        agg = agg.withColumns({c: round_half_away(c, n) for c, n in SERVING_ROUNDING.items()})
    return agg


def _weighted(value: str) -> Column:
    return F.sum(F.col(value) * F.col("trip_count"))


def _ratio(numerator: Column, trips: Column) -> Column:
    return F.when(trips != 0, numerator / trips)


def headline_measures(gold: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Trips, revenue, revenue per trip and trip-weighted distance and peak share.

    Rows are taken as stored.  A null factor adds nothing; NaN or infinite terms
    propagate; a ratio is null when trips is 0 or null.
    """
    grouped = gold.groupBy(*group_by) if group_by else gold.groupBy()
    agg = grouped.agg(
        F.sum("trip_count").cast("long").alias("trips"),
        F.sum("total_revenue").alias("revenue"),
        _weighted("avg_distance").alias("_dist_w"),
        _weighted("peak_trip_share").alias("_peak_w"),
    )
    trips = F.col("trips")
    return agg.select(
        *agg.columns[: len(group_by)],
        "trips",
        "revenue",
        _ratio(F.col("revenue"), trips).alias("revenue_per_trip"),
        _ratio(F.col("_dist_w"), trips).alias("avg_distance"),
        _ratio(F.col("_peak_w"), trips).alias("peak_trip_share"),
    )


def operations_overview(gold: DataFrame) -> DataFrame:
    return headline_measures(gold)


def monthly_overview(gold: DataFrame) -> DataFrame:
    labelled = gold.withColumn("pickup_month", F.date_format("pickup_date", "yyyy-MM"))
    return headline_measures(labelled, ["pickup_month"])


def daily_patterns(gold: DataFrame) -> DataFrame:
    m = headline_measures(gold, ["pickup_date"])
    return m.select("pickup_date", "trips", "peak_trip_share")


def zone_performance(gold: DataFrame) -> DataFrame:
    m = headline_measures(gold, ["pickup_zone"])
    return m.select("pickup_zone", "trips", "revenue", "revenue_per_trip", "avg_distance")


def top_zones(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k zones with the most trips: trips descending (nulls last), then zone name."""
    order = [F.col("trips").desc_nulls_last(), F.col("pickup_zone").asc()]
    per_zone = zone_performance(gold).select("pickup_zone", "trips")
    # orderBy + limit plans a per-partition top-k merge; the rank window sees only k rows.
    top = per_zone.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "pickup_zone", "trips")


def latest_gold_rows(gold: DataFrame, n: int = 20) -> DataFrame:
    """The n newest aggregate rows, busiest first within a date, then zone name."""
    order = [
        F.col("pickup_date").desc(),
        F.col("trip_count").desc_nulls_last(),
        F.col("pickup_zone").asc(),
    ]
    top = gold.orderBy(*order).limit(n)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("position", *GOLD_COLUMNS)


def silver_operations_overview(silver: DataFrame) -> DataFrame:
    """Headline measures straight from trip rows, to cross-check the weighted ones."""
    agg = silver.agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg(F.col("is_peak").cast("double")).alias("peak_trip_share"),
    )
    return agg.select(
        "trips",
        "revenue",
        _ratio(F.col("revenue"), F.col("trips")).alias("revenue_per_trip"),
        "avg_distance",
        "peak_trip_share",
    )
