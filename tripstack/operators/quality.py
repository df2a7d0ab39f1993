"""Data-quality checks and the publish gate.

Each table is scanned once: one aggregate collects every count a suite needs.
The one-row aggregates of different tables are stacked with a union and
folded into one row, then unpivoted into ``(check_name, passed, observed)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.functions import round_half_away

CHECK_SCHEMA = "check_name string, passed boolean, observed double"

BASELINE_CHECKS = (
    "bronze_nonempty",
    "silver_nonempty",
    "trip_id_unique",
    "positive_distance",
    "positive_duration",
    "zones_complete",
)
CROSS_LAYER_CHECKS = BASELINE_CHECKS + (
    "gold_grain_unique",
    "gold_trip_counts_reconciled",
    "gold_revenue_reconciled",
    "gold_metrics_finite",
)
TLC_CHECKS = (
    "bronze_nonempty",
    "silver_nonempty",
    "trip_id_complete",
    "trip_id_unique",
    "positive_distance",
    "positive_duration",
    "locations_complete",
    "gold_grain_unique",
)

# Relative tolerance of the Gold-vs-Silver revenue reconciliation.
REVENUE_TOLERANCE = 1e-8


class QualityGateError(RuntimeError):
    """A run stopped because at least one quality check failed."""


def _not_positive(c: str) -> Column:
    # NaN > 0 holds in Spark; a NaN or null value still fails the "all positive" rule.
    x = F.col(c)
    return F.coalesce(~(x > 0) | F.isnan(x), F.lit(True))


def _is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _bad_cell(c: str, dtype: str) -> Column:
    x = F.col(c)
    if dtype in ("double", "float"):
        return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return x.isNull()


def fold_one_row(frames: Sequence[DataFrame]) -> DataFrame:
    """Fold one-row frames with disjoint columns into one row (union, then first non-null)."""
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])


def raw_stats(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("raw_rows"))


def silver_stats(silver: DataFrame, key: str = "trip_id") -> DataFrame:
    """Every Silver count the canonical suites use, in one pass."""
    return silver.agg(*silver_stats_columns(key))


def silver_stats_columns(key: str = "trip_id") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("silver_rows"),
        # A struct keeps a null ID as one distinct value.
        F.count_distinct(F.struct(key)).alias("silver_distinct_ids"),
        F.count_if(F.col("trip_distance") <= 0).alias("distance_not_above_zero"),
        F.count_if(_not_positive("trip_distance")).alias("distance_failing"),
        F.count_if(F.col("trip_minutes") <= 0).alias("minutes_not_above_zero"),
        F.count_if(_not_positive("trip_minutes")).alias("minutes_failing"),
        (F.count_if(F.col("pickup_zone").isNull()) + F.count_if(F.col("dropoff_zone").isNull())).alias(
            "null_zone_cells"
        ),
        F.sum("revenue").alias("silver_revenue"),
    ]


def gold_stats(gold: DataFrame, zone: str = "pickup_zone") -> DataFrame:
    """Every Gold count the cross-layer suite uses, in one pass."""
    return gold.agg(*gold_stats_columns(gold, zone))


def gold_stats_columns(gold: DataFrame, zone: str = "pickup_zone") -> list[Column]:
    types = dict(gold.dtypes)
    bad_cells = [F.count_if(_bad_cell(c, types[c])) for c in
                 ("trip_count", "total_revenue", "avg_distance", "avg_trip_minutes", "peak_trip_share")]
    total_bad = bad_cells[0]
    for b in bad_cells[1:]:
        total_bad = total_bad + b
    return [
        F.count(F.lit(1)).alias("gold_rows"),
        F.count_distinct(F.struct("pickup_date", zone)).alias("gold_distinct_keys"),
        F.sum("trip_count").alias("gold_trips"),
        F.sum("total_revenue").alias("gold_revenue"),
        total_bad.alias("gold_bad_cells"),
    ]


# Per-date counts behind the ten checks. Added up over all dates they give the values that the checks observe.
PARTITION_STATS_SCHEMA = (
    "pickup_date date, silver_rows bigint, surplus_trip_rows bigint, nonpositive_distance bigint, "
    "nonpositive_duration bigint, missing_measures bigint, missing_zones bigint, silver_revenue double, "
    "gold_rows bigint, surplus_gold_rows bigint, gold_trips bigint, gold_revenue double, nonfinite_metrics bigint"
)
PARTITION_STATS = tuple(f.split()[0] for f in PARTITION_STATS_SCHEMA.split(", "))[1:]


def partition_check_stats(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per pickup date of either layer, every count of the ten checks.

    A trip ID belongs to its earliest date, so one that is held on two dates makes a surplus row on the later.
    A null date comes last and counts as one date. A layer without rows on a date gives 0.
    """
    missing = [F.count_if(F.col(c).isNull() | F.isnan(c)) for c in ("trip_distance", "trip_minutes")]
    counts = silver.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count(F.lit(1)).alias("surplus_trip_rows"),
        F.count_if(F.col("trip_distance") <= 0).alias("nonpositive_distance"),
        F.count_if(F.col("trip_minutes") <= 0).alias("nonpositive_duration"),
        (missing[0] + missing[1]).alias("missing_measures"),
        (F.count_if(F.col("pickup_zone").isNull()) + F.count_if(F.col("dropoff_zone").isNull())).alias("missing_zones"),
        F.sum("revenue").alias("silver_revenue"),
    )
    first = F.min(F.struct(F.col("pickup_date").isNull(), "pickup_date")).alias("first")
    owned = silver.groupBy("trip_id").agg(first).groupBy("first.pickup_date").agg((-F.count(F.lit(1))).alias("surplus_trip_rows"))
    types = dict(gold.dtypes)
    bad = [F.count_if(_bad_cell(c, types[c])) for c in
           ("trip_count", "total_revenue", "avg_distance", "avg_trip_minutes", "peak_trip_share")]
    by_zone = gold.groupBy("pickup_date", "pickup_zone").agg(
        F.count(F.lit(1)).alias("gold_rows"), (F.count(F.lit(1)) - 1).alias("surplus_gold_rows"),
        F.sum("trip_count").alias("gold_trips"), F.sum("total_revenue").alias("gold_revenue"),
        (bad[0] + bad[1] + bad[2] + bad[3] + bad[4]).alias("nonfinite_metrics"),
    ).drop("pickup_zone")
    every = counts.unionByName(owned, allowMissingColumns=True).unionByName(by_zone, allowMissingColumns=True)
    types = dict(f.split() for f in PARTITION_STATS_SCHEMA.split(", "))
    return every.groupBy("pickup_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(types[c]).alias(c) for c in PARTITION_STATS])


def checks_from_stats(raw_rows: int, total: dict[str, float]) -> list[dict]:
    """The ten checks, decided from the per-date counts added up over all dates."""
    gap = total["gold_revenue"] - total["silver_revenue"]
    largest = max(1.0, abs(total["gold_revenue"]), abs(total["silver_revenue"]))
    measured = total["missing_measures"] == 0
    checks = [
        ("bronze_nonempty", raw_rows > 0, raw_rows),
        ("silver_nonempty", total["silver_rows"] > 0, total["silver_rows"]),
        ("trip_id_unique", total["surplus_trip_rows"] == 0, total["surplus_trip_rows"]),
        ("positive_distance", measured and total["nonpositive_distance"] == 0, total["nonpositive_distance"]),
        ("positive_duration", measured and total["nonpositive_duration"] == 0, total["nonpositive_duration"]),
        ("zones_complete", total["missing_zones"] == 0, total["missing_zones"]),
        ("gold_grain_unique", total["surplus_gold_rows"] == 0, total["surplus_gold_rows"]),
        ("gold_trip_counts_reconciled", total["gold_trips"] == total["silver_rows"], total["gold_trips"] - total["silver_rows"]),
        ("gold_revenue_reconciled", math.isfinite(gap) and abs(gap) <= REVENUE_TOLERANCE * largest, round(gap, 6)),
        ("gold_metrics_finite", total["nonfinite_metrics"] == 0, total["nonfinite_metrics"]),
    ]
    return [{"check_name": name, "passed": passed, "observed": float(observed)} for name, passed, observed in checks]


def _check(name: str, passed: Column, observed: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        passed.alias("passed"),
        observed.cast("double").alias("observed"),
    )


def _baseline_structs() -> list[Column]:
    surplus = F.col("silver_rows") - F.col("silver_distinct_ids")
    return [
        _check("bronze_nonempty", F.col("raw_rows") > 0, F.col("raw_rows")),
        _check("silver_nonempty", F.col("silver_rows") > 0, F.col("silver_rows")),
        _check("trip_id_unique", surplus == 0, surplus),
        _check("positive_distance", F.col("distance_failing") == 0, F.col("distance_not_above_zero")),
        _check("positive_duration", F.col("minutes_failing") == 0, F.col("minutes_not_above_zero")),
        _check("zones_complete", F.col("null_zone_cells") == 0, F.col("null_zone_cells")),
    ]


def _cross_layer_structs() -> list[Column]:
    grain_surplus = F.col("gold_rows") - F.col("gold_distinct_keys")
    count_gap = F.coalesce(F.col("gold_trips"), F.lit(0)) - F.col("silver_rows")
    g = F.coalesce(F.col("gold_revenue"), F.lit(0.0))
    s = F.coalesce(F.col("silver_revenue"), F.lit(0.0))
    diff = g - s
    within = F.abs(diff) <= F.lit(REVENUE_TOLERANCE) * F.greatest(F.lit(1.0), F.abs(g), F.abs(s))
    revenue_ok = _is_finite(g) & _is_finite(s) & F.coalesce(within, F.lit(False))
    observed_gap = round_half_away(diff, 6)
    return [
        _check("gold_grain_unique", grain_surplus == 0, grain_surplus),
        _check("gold_trip_counts_reconciled", count_gap == 0, count_gap),
        _check("gold_revenue_reconciled", revenue_ok, observed_gap),
        _check("gold_metrics_finite", F.col("gold_bad_cells") == 0, F.col("gold_bad_cells")),
    ]


def _unpivot(stats: DataFrame, structs: list[Column]) -> DataFrame:
    return stats.select(F.inline(F.array(*structs)))


def baseline_quality_checks(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Six checks: non-empty layers, unique IDs, positive distance and duration, zones."""
    stats = fold_one_row([raw_stats(raw), silver_stats(silver)])
    return _unpivot(stats, _baseline_structs())


def cross_layer_quality_checks(raw: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Ten checks: the baseline six plus Gold grain, count and revenue reconciliation, finiteness."""
    stats = fold_one_row([raw_stats(raw), silver_stats(silver), gold_stats(gold)])
    return _unpivot(stats, _baseline_structs() + _cross_layer_structs())


def tlc_quality_checks(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Eight checks of the raw-file load; ``observed`` counts rows or repeated keys."""
    return _unpivot(tlc_stats(bronze, silver, gold), tlc_check_structs())


def tlc_stats(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """One row with every count of the eight raw-file checks, layer sizes included."""
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("trip_id").isNull()).alias("null_ids"),
        F.count_if(F.col("trip_distance") <= 0).alias("bad_distance"),
        F.count_if(F.col("trip_minutes") <= 0).alias("bad_minutes"),
        F.count_if(F.col("pickup_location_id").isNull() | F.col("dropoff_location_id").isNull()).alias(
            "missing_locations"
        ),
    )
    dup_ids = (
        silver.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("repeated_ids"))
    )
    dup_keys = (
        gold.groupBy("pickup_date", "pickup_location_id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("repeated_keys"))
    )
    g = gold.agg(F.count(F.lit(1)).alias("gold_rows"))
    return fold_one_row([b, s, dup_ids, dup_keys, g])


# Per-date counts behind the eight raw-file checks; the trip key contains the pickup time,
# so an ID never spans two dates and per-date repeated-ID counts sum to the table's.
TLC_DATE_STATS_SCHEMA = (
    "pickup_date date, silver_rows bigint, null_ids bigint, repeated_ids bigint, bad_distance bigint, "
    "bad_minutes bigint, missing_locations bigint, gold_rows bigint, repeated_keys bigint"
)
TLC_DATE_STATS_COLUMNS = tuple(f.split()[0] for f in TLC_DATE_STATS_SCHEMA.split(", "))


def tlc_date_stats(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per pickup date, the Silver and Gold counts of the eight raw-file checks."""
    by_id = silver.groupBy("pickup_date", "trip_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("trip_distance") <= 0).alias("a"),
        F.count_if(F.col("trip_minutes") <= 0).alias("b"),
        F.count_if(F.col("pickup_location_id").isNull() | F.col("dropoff_location_id").isNull()).alias("c"),
    )
    s = by_id.groupBy("pickup_date").agg(
        F.sum("n").alias("silver_rows"),
        F.sum(F.when(F.col("trip_id").isNull(), F.col("n")).otherwise(0)).alias("null_ids"),
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
        F.sum("a").alias("bad_distance"), F.sum("b").alias("bad_minutes"), F.sum("c").alias("missing_locations"),
    )
    by_key = gold.groupBy("pickup_date", "pickup_location_id").agg(F.count(F.lit(1)).alias("n"))
    g = by_key.groupBy("pickup_date").agg(F.sum("n").alias("gold_rows"), F.count_if(F.col("n") > 1).alias("repeated_keys"))
    fields = [f.split() for f in TLC_DATE_STATS_SCHEMA.split(", ")]
    both = s.join(g, "pickup_date", "full").fillna(0)
    return both.select(*[F.col(c).cast(t).alias(c) for c, t in fields])


def tlc_totals(bronze_rows: DataFrame, per_date: DataFrame) -> DataFrame:
    """One row of the eight checks' counts: archive rows plus per-date counts summed."""
    sums = per_date.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TLC_DATE_STATS_COLUMNS[1:]])
    return fold_one_row([bronze_rows, sums])


def tlc_check_structs() -> list[Column]:
    def chk(name: str, c: str, positive: bool) -> Column:
        x = F.col(c)
        return F.struct(
            F.lit(name).alias("check_name"),
            (x > 0 if positive else x == 0).alias("passed"),
            x.cast("long").alias("observed"),
        )

    return [
            chk("bronze_nonempty", "bronze_rows", True),
            chk("silver_nonempty", "silver_rows", True),
            chk("trip_id_complete", "null_ids", False),
            chk("trip_id_unique", "repeated_ids", False),
            chk("positive_distance", "bad_distance", False),
            chk("positive_duration", "bad_minutes", False),
            chk("locations_complete", "missing_locations", False),
            chk("gold_grain_unique", "repeated_keys", False),
    ]


def quality_gate(checks: DataFrame) -> DataFrame:
    """One row: whether every check passed, and the sorted names of those that did not."""
    ok = F.coalesce(F.col("passed"), F.lit(False))
    return checks.agg(
        F.coalesce(F.bool_and(ok), F.lit(True)).alias("gate_passed"),
        F.sort_array(F.collect_list(F.when(~ok, F.col("check_name")))).alias("failed_checks"),
    )
