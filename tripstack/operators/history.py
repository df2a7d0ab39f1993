"""What each delivery changed: versions of trips, late corrections, restated figures and rejected rows.

All start from :func:`clean_deliveries`, which holds for every admitted delivery its clean trips. The row that a
delivery replaces in the trip layer is the trip's row in the latest earlier delivery that has one, so one ordered
pass over a trip's rows replays the whole incremental load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions import has_visible_char
from tripstack.operators import clean
from tripstack.sources.tables import supported_suffix

DELIVERY = ("source_file", "arrived_at")
#: Days before the newest pickup date that an incremental mart refresh looks back.
LOOKBACK_DAYS = 62
#: Smallest change of a day's revenue that counts as a restatement: half a cent.
REVENUE_STEP = 0.005


def clean_deliveries(landed: DataFrame) -> DataFrame:
    """One row per admitted delivery and trip: the trip's last valid line there, with derived features.

    A delivery is admitted when its suffix is supported and a row is valid, so its valid rows tell enough.
    """
    valid = clean.coerce_trip_records(landed).where(clean.is_valid_trip() & supported_suffix(F.col("source_file")))
    latest = Window.partitionBy("trip_id", *DELIVERY).orderBy(F.desc("line_no"))
    last = valid.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1")
    return clean.with_trip_features(last).select(*DELIVERY, *clean.SILVER_COLUMNS)


def _by_trip():
    return Window.partitionBy("trip_id").orderBy("arrived_at", "source_file")


def trip_versions(deliveries: DataFrame) -> DataFrame:
    """Every version of each trip with the time span in which it was the stored one.

    A delivery begins a version when any value differs from the trip's previous row; nulls are equal.
    """
    values = F.struct(*[c for c in clean.SILVER_COLUMNS if c != "trip_id"])
    before = F.lag(values).over(_by_trip())
    changed = deliveries.withColumn("_new", before.isNull() | ~values.eqNullSafe(before)).where("_new")
    return changed.select(
        "trip_id", F.row_number().over(_by_trip()).cast("long").alias("version"), "source_file",
        F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(_by_trip()).alias("valid_to"),
        *[c for c in clean.SILVER_COLUMNS if c != "trip_id"],
    )


def delivery_lateness(deliveries: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per delivery, the trips dated more than ``lookback_days`` before the newest date known until then."""
    newest = deliveries.groupBy(*DELIVERY).agg(F.max("pickup_date").alias("_newest"))
    earlier = Window.orderBy("arrived_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)  # one row per delivery
    known = newest.select(*DELIVERY, F.max("_newest").over(earlier).alias("newest_before"))
    moved = deliveries.select(*DELIVERY, "pickup_date", F.lag("pickup_date").over(_by_trip()).alias("_old"))

    def late(c: str):
        return F.coalesce(F.datediff("newest_before", c) > lookback_days, F.lit(False))

    return moved.join(known, list(DELIVERY)).groupBy(*DELIVERY, "newest_before").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(late("pickup_date")).alias("late_trips"),
        F.count_if(late("pickup_date") & F.col("_old").isNotNull()).alias("late_corrections"),
        F.count_if(~late("pickup_date") & late("_old")).alias("moved_from_late"),
    )


def gold_restatements(deliveries: DataFrame) -> DataFrame:
    """How each daily zone figure changed after its first publication.

    Every trip row adds to its own date and zone and takes its previous row away from that one's. The sums per
    delivery are the steps of each figure.
    """
    old = F.lag(F.struct("pickup_date", "pickup_zone", "revenue")).over(_by_trip())
    both = deliveries.withColumn("_old", old).select(*DELIVERY, F.explode(F.array(
        F.struct("pickup_date", "pickup_zone", F.lit(1).alias("trips"), "revenue"),
        F.struct("_old.pickup_date", "_old.pickup_zone", F.lit(-1).alias("trips"), (-F.col("_old.revenue")).alias("revenue")),
    )).alias("c")).select(*DELIVERY, "c.*").where("pickup_date IS NOT NULL")
    key = ["pickup_date", "pickup_zone"]
    steps = both.groupBy(*key, *DELIVERY).agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    order = Window.partitionBy(*key).orderBy("arrived_at", "source_file")
    first = F.row_number().over(order) == 1
    restated = ~F.col("_first") & ((F.col("trips") != 0) | (F.abs("revenue") >= REVENUE_STEP))
    return steps.withColumn("_first", first).groupBy(*key).agg(
        F.max(F.when(F.col("_first"), F.col("arrived_at"))).alias("first_published"),
        F.sum(F.when(F.col("_first"), F.col("trips"))).alias("first_trips"),
        F.sum(F.when(F.col("_first"), F.col("revenue"))).alias("first_revenue"),
        F.sum("trips").alias("final_trips"),
        F.when(F.sum("trips") == 0, F.lit(0.0)).otherwise(F.sum("revenue")).alias("final_revenue"),
        F.count_if(restated).alias("restatements"),
        F.max(F.when(restated, F.col("arrived_at"))).alias("last_restated"),
    )


def quarantined_rows(landed: DataFrame) -> DataFrame:
    """Every raw row that is not among its delivery's clean trips, unchanged, with all its faults in ``reasons``.

    A row without faults is there when a later line of the delivery holds a valid row of the same trip.
    """
    names = ("pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount")
    typed = clean.coerce_trip_records(landed.withColumn("_raw", F.struct(*landed.columns)), carry=["_raw"])
    pickup, dropoff, distance, fare = (F.col(n) for n in names)
    faults = {
        "blank_trip_id": ~F.coalesce(has_visible_char("trip_id"), F.lit(False)),
        "bad_pickup_time": pickup.isNull(),
        "bad_dropoff_time": dropoff.isNull(),
        "dropoff_not_after_pickup": dropoff <= pickup,
        "missing_pickup_zone": F.col("pickup_zone").isNull(),
        "missing_dropoff_zone": F.col("dropoff_zone").isNull(),
        "bad_distance": distance.isNull() | (distance <= 0),
        "bad_fare": fare.isNull() | (fare < 0),
    }
    found = F.array_compact(F.array(*[F.when(faults[name], F.lit(name)) for name in sorted(faults)]))
    judged = typed.select("_raw", "trip_id", *DELIVERY, "line_no", found.alias("reasons"))
    valid = F.when(F.size("reasons") == 0, F.col("line_no"))
    # Lines that cannot supersede another get a window of their own, so a blank ID on many rows makes no large group.
    alone = F.when(F.size("reasons") > 0, F.col("line_no"))
    last = F.max(valid).over(Window.partitionBy(*DELIVERY, "trip_id", alone))
    return judged.withColumn("_last", last).where((F.size("reasons") > 0) | (F.col("line_no") < F.col("_last"))).select(
        "_raw.*", F.when(F.size("reasons") > 0, F.col("reasons")).otherwise(F.array(F.lit("superseded"))).alias("reasons")
    )
