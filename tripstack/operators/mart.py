"""The serving mart: a typed staging projection, a 62-day lookback refresh and its tests.

The mart is refreshed by delete-and-insert on (pickup_date, pickup_zone):
stored keys the new aggregate produces are replaced, all others stay.  Changes
older than the lookback are not picked up, and stored keys the new rows lack
are kept; both limits are part of the mart's contract.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.operators.metrics import GOLD_COLUMNS, daily_zone_aggregate
from tripstack.operators.quality import fold_one_row

# Days before the mart's newest date that an incremental run re-aggregates.
LOOKBACK_DAYS = 62
# Cutoff used when the stored mart has no rows.
EMPTY_MART_CUTOFF = dt.date(1900, 1, 1)

# The last rounded place of the mart's means and shares.
MEAN_STEPS = {"avg_distance": 0.01, "avg_trip_minutes": 0.01, "peak_trip_share": 0.0001}

STAGING_SCHEMA = (
    "trip_id string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "pickup_zone string, dropoff_zone string, passenger_count int, trip_distance double, "
    "fare_amount double, tip_amount double, revenue double, trip_minutes double, "
    "pickup_date date, is_peak int"
)


def staging_trips(silver: DataFrame) -> DataFrame:
    """Thirteen typed columns of the trip layer; hour and payment type are dropped."""
    fields = [f.split() for f in STAGING_SCHEMA.split(", ")]
    return silver.select(*[F.col(n).try_cast(t).alias(n) for n, t in fields])


def mart_aggregate(staging: DataFrame) -> DataFrame:
    """Rounded daily zone aggregate counting every row; null keys form their own groups."""
    agg = daily_zone_aggregate(staging, count_rows=True, rounded=True)
    return agg.select(*GOLD_COLUMNS)


def lookback_cutoff(mart: DataFrame):
    """Scalar-subquery column: newest mart date minus the lookback, or 1900-01-01 when empty."""
    return mart.agg(
        F.coalesce(F.date_sub(F.max("pickup_date"), LOOKBACK_DAYS), F.lit(EMPTY_MART_CUTOFF))
    ).scalar()


def lookback_rows(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Staging rows on or after the cutoff; the filter reaches a date-partitioned scan."""
    return staging.filter(F.col("pickup_date") >= lookback_cutoff(mart))


def delete_insert(stored: DataFrame, fresh: DataFrame, keys=("pickup_date", "pickup_zone")) -> DataFrame:
    """Drop stored rows whose key the fresh rows hold, then add the fresh rows.

    Equality is plain SQL equality, so a null in a key matches nothing.
    """
    fresh_keys = fresh.select(*keys).distinct()
    kept = stored.join(fresh_keys, list(keys), "left_anti")
    return kept.select(*GOLD_COLUMNS).unionByName(fresh.select(*GOLD_COLUMNS))


def incremental_mart(staging: DataFrame, mart: DataFrame | None) -> DataFrame:
    """Full build when no mart exists; otherwise lookback re-aggregation plus delete-insert."""
    if mart is None:
        return mart_aggregate(staging)
    fresh = mart_aggregate(lookback_rows(staging, mart))
    return delete_insert(mart, fresh)


def mart_column_tests(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Eight declared tests as (test_name, failures, passed)."""
    s = staging.agg(
        F.count_if(F.col("trip_id").isNull()).alias("not_null_stg_trips_trip_id"),
        F.count_if(F.col("pickup_datetime").isNull()).alias("not_null_stg_trips_pickup_datetime"),
        F.count_if(F.col("pickup_zone").isNull()).alias("not_null_stg_trips_pickup_zone"),
    )
    dup_ids = (
        staging.filter(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("unique_stg_trips_trip_id"))
    )
    m = mart.agg(
        F.count_if(F.col("pickup_date").isNull()).alias("not_null_fct_daily_zone_trips_pickup_date"),
        F.count_if(F.col("pickup_zone").isNull()).alias("not_null_fct_daily_zone_trips_pickup_zone"),
        F.count_if(F.col("trip_count").isNull()).alias("not_null_fct_daily_zone_trips_trip_count"),
    )
    grain = (
        mart.groupBy("pickup_date", "pickup_zone").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("fct_daily_zone_trips_grain"))
    )
    folded = fold_one_row([s, dup_ids, m, grain])
    names = [
        "not_null_stg_trips_trip_id",
        "not_null_stg_trips_pickup_datetime",
        "not_null_stg_trips_pickup_zone",
        "not_null_fct_daily_zone_trips_pickup_date",
        "not_null_fct_daily_zone_trips_pickup_zone",
        "not_null_fct_daily_zone_trips_trip_count",
        "unique_stg_trips_trip_id",
        "fct_daily_zone_trips_grain",
    ]
    rows = [
        F.struct(
            F.lit(n).alias("test_name"),
            F.col(n).cast("long").alias("failures"),
            (F.col(n) == 0).alias("passed"),
        )
        for n in names
    ]
    return folded.select(F.inline(F.array(*rows)))


def grain_violations(mart: DataFrame) -> DataFrame:
    """Each (pickup_date, pickup_zone) held by more than one mart row, with its row count."""
    return (
        mart.groupBy("pickup_date", "pickup_zone")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def duplicate_keys(silver: DataFrame, key: str = "trip_id") -> DataFrame:
    """Each non-null key stored more than once, with its row count."""
    return (
        silver.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def refresh_drift(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Keys where the incrementally refreshed mart differs from a full rebuild of it.

    ``drift`` is ``missing_in_incremental`` (the rebuild has the key, the refresh
    does not), ``stale_key`` (the refresh keeps a key the rebuild lacks),
    ``duplicate_rows`` (the refresh holds the key more than once) or
    ``value_mismatch`` (the trip count differs, revenue by more than half a cent, or a mean or
    share by more than its last place).
    Keys compare null-safely; keys that agree are left out.
    """
    incremental = incremental_mart(staging, mart).groupBy("pickup_date", "pickup_zone").agg(
        F.count(F.lit(1)).alias("incremental_rows"),
        F.sum("trip_count").alias("incremental_trip_count"),
        F.sum("total_revenue").alias("incremental_revenue"),
        *[F.max(c).alias(c) for c in MEAN_STEPS],
    )
    full = mart_aggregate(staging).select(
        F.col("pickup_date").alias("_d"), F.col("pickup_zone").alias("_z"),
        F.col("trip_count").alias("full_trip_count"), F.col("total_revenue").alias("full_revenue"),
        *[F.col(c).alias(f"_{c}") for c in MEAN_STEPS], F.lit(True).alias("_in_full"),
    )
    # Decimal sums do not depend on their order; there is none where a revenue has no decimal value.
    amount = F.col("revenue").try_cast("decimal(28,6)")
    exact = staging.groupBy(F.col("pickup_date").alias("_ed"), F.col("pickup_zone").alias("_ez")).agg(
        F.when(F.count("revenue") == F.count(amount), F.sum(amount)).alias("_exact_revenue")
    )
    full = full.join(exact, F.col("_d").eqNullSafe(F.col("_ed")) & F.col("_z").eqNullSafe(F.col("_ez")), "left")
    on = F.col("pickup_date").eqNullSafe(F.col("_d")) & F.col("pickup_zone").eqNullSafe(F.col("_z"))
    both = incremental.join(full, on, "full")
    in_incr = F.col("incremental_rows").isNotNull()
    in_full = F.col("_in_full").isNotNull()
    differs = ~F.col("incremental_trip_count").eqNullSafe(F.col("full_trip_count"))
    stored_revenue, half_cent = F.col("incremental_revenue"), F.lit("0.005").cast("decimal(4,3)")
    differs = differs | F.coalesce(
        F.abs(stored_revenue.try_cast("decimal(28,6)") - F.col("_exact_revenue")) > half_cent,
        F.abs(stored_revenue - F.col("full_revenue")) > 0.005,
        ~stored_revenue.eqNullSafe(F.col("full_revenue")),
    )
    for c, step in MEAN_STEPS.items():
        # Sums of doubles depend on their order, which may move the last rounded place by one.
        apart = F.abs(F.col(c) - F.col(f"_{c}")) > 1.5 * step
        differs = differs | F.coalesce(apart, ~F.col(c).eqNullSafe(F.col(f"_{c}")))
    drift = (
        F.when(~in_incr, F.lit("missing_in_incremental"))
        .when(~in_full, F.lit("stale_key"))
        .when(F.col("incremental_rows") > 1, F.lit("duplicate_rows"))
        .when(differs, F.lit("value_mismatch"))
    )
    return both.select(
        F.coalesce("pickup_date", "_d").alias("pickup_date"),
        F.when(in_incr, F.col("pickup_zone")).otherwise(F.col("_z")).alias("pickup_zone"),
        drift.alias("drift"),
        F.coalesce(F.col("incremental_rows"), F.lit(0)).cast("long").alias("incremental_rows"),
        F.col("incremental_trip_count").cast("long"),
        F.col("full_trip_count").cast("long"),
        "incremental_revenue",
        "full_revenue",
    ).filter(F.col("drift").isNotNull())
