"""Column expressions used across the library (all built-in Spark functions)."""

from tripstack.functions.parsing import (
    finite_or_null,
    has_visible_char,
    parse_decimal_text,
    parse_wall_clock,
    strip_unicode_space,
)
from tripstack.functions.trips import (
    PEAK_HOURS,
    content_hashes,
    csv_line_bytes,
    is_peak,
    pickup_date,
    pickup_hour,
    record_hash,
    revenue,
    round_half_away,
    source_month,
    trip_key,
    trip_minutes,
    utc_text,
)

__all__ = [
    "PEAK_HOURS",
    "content_hashes",
    "csv_line_bytes",
    "finite_or_null",
    "has_visible_char",
    "is_peak",
    "parse_decimal_text",
    "parse_wall_clock",
    "pickup_date",
    "pickup_hour",
    "record_hash",
    "revenue",
    "round_half_away",
    "source_month",
    "strip_unicode_space",
    "trip_key",
    "trip_minutes",
    "utc_text",
]
