"""Typing, validation and deduplication of raw canonical trip rows (Bronze -> Silver).

The canonical profile carries a supplied ``trip_id``.  Raw values are text;
they are coerced with strict parsers, rows failing the validity rule are
dropped, and the last valid row of each ID in input order wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions import (
    has_visible_char,
    is_peak,
    parse_decimal_text,
    parse_wall_clock,
    pickup_date,
    pickup_hour,
    revenue,
    trip_minutes,
)
from tripstack.sources.tables import require_columns, supported_suffix

# Columns every canonical batch must carry (payment_type is optional).
REQUIRED_COLUMNS = (
    "trip_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_zone",
    "dropoff_zone",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
)

# Columns identifying a delivered raw line; kept through coercion when present.
LINE_COLUMNS = ("source_file", "arrived_at", "line_no")

# Input order of landed lines: delivery time, then line number (file name breaks ties).
INPUT_ORDER = ("arrived_at", "line_no", "source_file")

SILVER_SCHEMA = (
    "trip_id string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "pickup_zone string, dropoff_zone string, passenger_count double, trip_distance double, "
    "fare_amount double, tip_amount double, payment_type string, trip_minutes double, "
    "revenue double, pickup_date date, pickup_hour int, is_peak int"
)
SILVER_COLUMNS = tuple(f.split()[0] for f in SILVER_SCHEMA.split(", "))



def coerce_trip_records(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Type every raw row: unparseable text and non-finite numbers become null; no row is dropped.

    ``carry`` names extra columns passed through unchanged.
    """
    require_columns(raw, REQUIRED_COLUMNS)
    keep = [c for c in LINE_COLUMNS if c in raw.columns] + list(carry)
    payment = F.col("payment_type") if "payment_type" in raw.columns else F.lit(None)
    return raw.select(
        *keep,
        F.col("trip_id").cast("string").alias("trip_id"),
        parse_wall_clock("pickup_datetime").alias("pickup_datetime"),
        parse_wall_clock("dropoff_datetime").alias("dropoff_datetime"),
        F.col("pickup_zone").cast("string").alias("pickup_zone"),
        F.col("dropoff_zone").cast("string").alias("dropoff_zone"),
        parse_decimal_text("passenger_count").alias("passenger_count"),
        parse_decimal_text("trip_distance").alias("trip_distance"),
        parse_decimal_text("fare_amount").alias("fare_amount"),
        parse_decimal_text("tip_amount").alias("tip_amount"),
        payment.cast("string").alias("payment_type"),
    )


def is_valid_trip() -> Column:
    """Validity rule over coerced columns; never null."""
    rule = (
        has_visible_char("trip_id")
        & F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
        & F.col("pickup_zone").isNotNull()
        & F.col("dropoff_zone").isNotNull()
        & (F.col("trip_distance") > 0)
        & (F.col("fare_amount") >= 0)
    )
    return F.coalesce(rule, F.lit(False))


def with_trip_features(df: DataFrame) -> DataFrame:
    """Add duration, revenue, pickup date and hour, and the peak flag."""
    return df.withColumns(
        {
            "trip_minutes": trip_minutes("pickup_datetime", "dropoff_datetime"),
            "revenue": revenue("fare_amount", "tip_amount"),
            "pickup_date": pickup_date("pickup_datetime"),
            "pickup_hour": pickup_hour("pickup_datetime"),
        }
    ).withColumn("is_peak", is_peak("pickup_hour"))


def keep_last_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (the last in input order).

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key repeated on many rows is cut to one row per map task.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def clean_trips(raw: DataFrame, order: Sequence[str] = INPUT_ORDER) -> DataFrame:
    """Raw canonical rows -> one clean trip per ``trip_id`` (its last valid row)."""
    return clean_coerced(coerce_trip_records(raw), order)


def clean_coerced(coerced: DataFrame, order: Sequence[str] = INPUT_ORDER, keep: Sequence[str] = ()) -> DataFrame:
    """Coerced rows -> one clean trip per ``trip_id`` (its last valid row), with the further columns ``keep``."""
    valid = coerced.filter(is_valid_trip())
    order = [c for c in order if c in valid.columns]
    latest = keep_last_per_key(valid, "trip_id", order)
    return with_trip_features(latest).select(*SILVER_COLUMNS, *keep)


def conform_silver(df: DataFrame) -> DataFrame:
    """Project and cast a trip frame to the Silver column set and types."""
    fields = [f.split() for f in SILVER_SCHEMA.split(", ")]
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in fields])


def admit_batches(raw: DataFrame) -> DataFrame:
    """One row per delivery (source_file, arrived_at): counts and the loader's decision."""
    coerced = coerce_trip_records(raw)
    per_batch = coerced.groupBy("source_file", "arrived_at").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_valid_trip()).alias("valid_rows"),
    )
    reason = (
        F.when(~supported_suffix(F.col("source_file")), F.lit("unsupported_suffix"))
        .when(F.col("valid_rows") == 0, F.lit("no_valid_rows"))
        .otherwise(F.lit(None).cast("string"))
    )
    return per_batch.select(
        "source_file",
        "arrived_at",
        "raw_rows",
        "valid_rows",
        reason.isNull().alias("admitted"),
        reason.alias("reason"),
    )
