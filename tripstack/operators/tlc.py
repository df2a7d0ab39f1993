"""Raw yellow-cab style trip files: conforming, hashed identities and trip-layer candidates.

Column names in these files vary in case, so they are matched
case-insensitively.  A trip's identity is a SHA-256 of vendor, both times and
both locations; a row's content hash covers every source column and keys the
insert-only row archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions import (
    finite_or_null,
    is_peak,
    record_hash,
    round_half_away,
    source_month,
    trip_key,
    trip_minutes,
)
from tripstack.operators.metrics import SERVING_ROUNDING
from tripstack.sources.tables import require_columns, resolve_columns

# Source columns of a raw file with their types, in the files' own spelling.
SOURCE_SCHEMA = (
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("Airport_fee", "double"),
)
SOURCE_COLUMNS = tuple(n for n, _ in SOURCE_SCHEMA)

# Columns a raw file must carry, matched ignoring case.
REQUIRED_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
    "passenger_count", "trip_distance", "fare_amount", "tip_amount",
)

KEY_COLUMNS = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")

SILVER_SCHEMA = (
    "trip_id string, source_file string, source_month string, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int, passenger_count int, "
    "trip_distance double, fare_amount double, tip_amount double, trip_minutes double, revenue double, "
    "pickup_date date, pickup_hour int, is_peak int"
)
SILVER_COLUMNS = tuple(f.split()[0] for f in SILVER_SCHEMA.split(", "))

GOLD_SCHEMA = (
    "pickup_date date, pickup_location_id int, trip_count bigint, total_revenue double, "
    "avg_distance double, avg_trip_minutes double, peak_trip_share double"
)
GOLD_COLUMNS = tuple(f.split()[0] for f in GOLD_SCHEMA.split(", "))

ARCHIVE_SCHEMA = (
    "source_file string, source_month string, ingested_at timestamp, "
    + ", ".join(f"{n} {t}" for n, t in SOURCE_SCHEMA)
)
ARCHIVE_COLUMNS = ("source_file", "source_month", "ingested_at") + SOURCE_COLUMNS


def new_columns(df: DataFrame) -> list[str]:
    """Columns that the source has added beyond the known ones, in the frame's own spelling."""
    known = {c.lower() for c in (*ARCHIVE_COLUMNS, "landed_at", "record_hash", "batch_id")}
    return [c for c in df.columns if c.lower() not in known]


def conform(raw: DataFrame) -> DataFrame:
    """Source columns under their canonical names and types, plus source_file and landed_at.

    Required columns must be present (case ignored); optional ones absent from
    a file become null.  Columns that the source has added keep their type and
    follow under lower-case names, so that files may differ in their spelling.
    """
    require_columns(raw, REQUIRED_COLUMNS, ignore_case=True)
    names = resolve_columns(raw, SOURCE_COLUMNS + ("source_file", "landed_at"))
    cols = []
    for n, t in SOURCE_SCHEMA:
        c = F.col(names[n]) if n in names else F.lit(None)
        cols.append(c.try_cast(t).alias(n))
    meta = [F.col(names[m]).alias(m) for m in ("source_file", "landed_at") if m in names]
    return raw.select(*meta, *cols, *(F.col(f"`{c}`").alias(c.lower()) for c in new_columns(raw)))


def with_record_hash(conformed: DataFrame) -> DataFrame:
    """Add the row content hash over every source column, new ones included.

    A null field is left out of the hash, so a row hashes the same before and
    after the source gains a column that is null for it.
    """
    return conformed.withColumn("record_hash", record_hash([*SOURCE_COLUMNS, *new_columns(conformed)]))


def with_trip_key(conformed: DataFrame) -> DataFrame:
    return conformed.withColumn("trip_id", trip_key(*KEY_COLUMNS))


def file_months(raw: DataFrame) -> DataFrame:
    """Month label of each distinct landed file path."""
    return raw.select("source_file").distinct().withColumn("source_month", source_month("source_file"))


def trip_keys(raw: DataFrame) -> DataFrame:
    """Hashed identity of each distinct (vendor, pickup, drop-off, pickup and drop-off location)."""
    c = conform(raw)
    return c.select(*KEY_COLUMNS).distinct().withColumn("trip_id", trip_key(*KEY_COLUMNS))


def valid_trips(raw: DataFrame) -> DataFrame:
    """Every valid raw row with its hashed trip key; non-finite numbers count as missing."""
    typed = conform(raw).select(
        "source_file", "landed_at",
        trip_key(*KEY_COLUMNS).alias("trip_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        finite_or_null("passenger_count").try_cast("int").alias("passenger_count"),
        finite_or_null("trip_distance").alias("trip_distance"),
        finite_or_null("fare_amount").alias("fare_amount"),
        finite_or_null("tip_amount").alias("tip_amount"),
    )
    return typed.filter(F.coalesce(
        F.col("pickup_datetime").isNotNull()
        & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
        & F.col("pickup_location_id").isNotNull()
        & F.col("dropoff_location_id").isNotNull()
        & (F.col("trip_distance") > 0)
        & (F.col("fare_amount") >= 0),
        F.lit(False),
    ))


def silver_candidates(raw: DataFrame) -> DataFrame:
    """Valid trips, one per hashed key: the row of the latest-landed file."""
    return latest_trips(valid_trips(raw)).select(*SILVER_COLUMNS)


def latest_trips(valid: DataFrame, *latest: Column, **of_key: Column) -> DataFrame:
    """One of the valid rows per hashed key: the first by ``latest``, then the one of the latest-landed file.

    Different rows of one key inside one file are ranked by fare, tip, distance and passengers (descending). Rows equal
    in all of these give the same trip, so the choice is stable across runs and engines. ``of_key`` adds aggregates
    over all valid rows of the key, by name.
    """
    w = Window.partitionBy("trip_id").orderBy(
        *latest, F.col("landed_at").desc(), F.col("source_file").desc(), F.col("fare_amount").desc(),
        F.col("tip_amount").desc_nulls_last(), F.col("trip_distance").desc(),
        F.col("passenger_count").desc_nulls_last(),
    )
    # The same order for both, so that one sort serves them.
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = valid.withColumns({"_r": F.row_number().over(w), **{name: value.over(whole) for name, value in of_key.items()}})
    chosen = ranked.filter("_r = 1").drop("_r")
    return chosen.withColumns({
        "source_month": source_month("source_file"),
        "trip_minutes": trip_minutes("pickup_datetime", "dropoff_datetime"),
        "revenue": F.col("fare_amount") + F.coalesce(F.col("tip_amount"), F.lit(0.0)),
        "pickup_date": F.to_date("pickup_datetime"),
        "pickup_hour": F.hour("pickup_datetime").cast("int"),
    }).withColumn("is_peak", is_peak("pickup_hour"))


def archive_rows(raw: DataFrame, *first: Column) -> DataFrame:
    """Archive form of raw rows: one row per distinct content, the first by ``first``, then from the earliest-landed file."""
    c = with_record_hash(conform(raw))
    w = Window.partitionBy("record_hash").orderBy(*first, F.col("landed_at").asc(), F.col("source_file").asc())
    kept = c.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return kept.select(
        "source_file",
        source_month("source_file").alias("source_month"),
        F.col("landed_at").alias("ingested_at"),
        *SOURCE_COLUMNS,
        *(F.col(f"`{name}`") for name in new_columns(c)),
        "record_hash",
    )


def location_aggregate(silver: DataFrame) -> DataFrame:
    """Rounded daily aggregate per pickup location (trip-layer rows are valid and keyed)."""
    agg = silver.groupBy("pickup_date", "pickup_location_id").agg(
        F.count(F.lit(1)).cast("long").alias("trip_count"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_minutes").alias("avg_trip_minutes"),
        F.avg(F.col("is_peak").cast("double")).alias("peak_trip_share"),
    )
    agg = agg.withColumns({c: round_half_away(c, n) for c, n in SERVING_ROUNDING.items()})
    return agg.select(*GOLD_COLUMNS)
