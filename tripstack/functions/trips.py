"""Derived trip features, identity keys and formatting helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours of day counted as peak period, every day of the week: 07-09 and 16-19.
PEAK_HOURS = (7, 8, 9, 16, 17, 18, 19)

# Text standing for a null field inside the hashed trip identity.
NULL_TOKEN = "<null>"

# Month label inside a landed file path: four digits, a hyphen and two digits.
MONTH_IN_PATH = r"(\d{4}-\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Wall-clock minutes between two naive timestamps, with fractions (microsecond exact)."""
    micros = F.timestamp_diff("MICROSECOND", _col(pickup), _col(dropoff))
    return micros.cast("double") / F.lit(6e7)


def revenue(fare: Column | str, tip: Column | str) -> Column:
    """Fare plus tip, a missing tip counted as zero; other charges are not revenue."""
    return _col(fare) + F.coalesce(_col(tip), F.lit(0.0))


def pickup_date(pickup: Column | str) -> Column:
    return F.to_date(_col(pickup))


def pickup_hour(pickup: Column | str) -> Column:
    return F.hour(_col(pickup)).cast("int")


def is_peak(hour: Column | str) -> Column:
    """1 for a peak-period hour, 0 otherwise, null for a null hour."""
    h = _col(hour)
    return F.when(h.isNull(), F.lit(None).cast("int")).otherwise(h.isin(*PEAK_HOURS).cast("int"))


def source_month(path: Column | str) -> Column:
    """First ``dddd-dd`` anywhere in a path (a directory name counts), else the empty string."""
    return F.regexp_extract(_col(path), MONTH_IN_PATH, 1)


def trip_key(
    vendor: Column | str,
    pickup: Column | str,
    dropoff: Column | str,
    pu_location: Column | str,
    do_location: Column | str,
) -> Column:
    """Hashed trip identity: SHA-256 of ``v|pickup|dropoff|pu|do`` with nulls as ``<null>``.

    Integers print as decimals and naive timestamps as ``yyyy-MM-dd HH:mm:ss`` plus
    the fraction without trailing zeros, which is Spark's string cast.
    """
    parts = [
        F.coalesce(_col(c).cast("string"), F.lit(NULL_TOKEN))
        for c in (vendor, pickup, dropoff, pu_location, do_location)
    ]
    return F.sha2(F.concat_ws("|", *parts), 256)


def record_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's JSON over the given columns in sorted-name order.

    Timestamps are written with microseconds so that distinct instants never
    share a text form; a null field is left out, so a column that a row lacks
    counts as null.
    """
    ordered = sorted(columns, key=str.lower)
    payload = F.to_json(
        F.struct(*[F.col(f"`{c}`") for c in ordered]),
        {
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        },
    )
    return F.sha2(payload, 256)


def content_hashes(columns: Sequence[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row's values in the given columns.

    Each value is paired with its null flag so that nulls in different columns
    never hash alike; summed over rows they give an order-independent content
    fingerprint of a batch.
    """
    parts = []
    for c in sorted(columns):
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts), F.xxhash64(F.lit("content"), *parts)


def csv_line_bytes(columns: Sequence[str]) -> Column:
    """Bytes of a row written as a CSV line in UTF-8 without quotes, line end included."""
    return F.octet_length(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])) + 1


def round_half_away(x: Column | str, places: int) -> Column:
    """Round half away from zero, at any size; non-finite values pass through."""
    return F.round(_col(x), places)


def utc_text(ts: Column | str, session_zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> Column:
    """Render an instant as UTC wall-clock text whatever the session time zone."""
    wall = F.convert_timezone(F.lit(session_zone), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(wall, fmt)
