"""Strict parsers for raw text columns.

Raw batches arrive as text.  Spark's own casts are lenient (they accept ``T``
separators, zone offsets, one-digit months, ``1.0d`` and hexadecimal), so each
parser first checks the exact accepted shape with a regular expression and
only then casts.  Anything else becomes null; no row is dropped here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm, optionally :ss, optionally a fraction of 1 to 6 digits after the seconds.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?\z"

# Plain decimal text with an optional sign and exponent (no hex, no type suffix), between any Unicode white space.
DECIMAL_TEXT_PATTERN = r"^(?U:\s*)([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)(?U:\s*)\z"

# Unicode white space (tab, no-break space, ...) at either end of a value.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def has_visible_char(c: Column | str) -> Column:
    """True when the text holds at least one non-white-space character; null stays null."""
    return _col(c).rlike(r"(?U)\S")


def finite_or_null(c: Column | str) -> Column:
    """Replace NaN and +/-infinity with null in a double column."""
    x = _col(c)
    # NaN orders above infinity.
    return F.when(F.abs(x) < float("inf"), x)


def parse_decimal_text(c: Column | str) -> Column:
    """Parse decimal text (surrounding white space ignored) to a finite double, else null.

    One expression checks the shape and cuts out the number, since a filter on the result repeats all of it.
    """
    return finite_or_null(F.regexp_extract(_col(c).cast("string"), DECIMAL_TEXT_PATTERN, 1).try_cast("double"))


def parse_wall_clock(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss[.f]]`` to a naive timestamp; impossible dates are null."""
    text = _col(c).cast("string")
    return F.when(text.rlike(WALL_CLOCK_PATTERN), text.try_cast("timestamp_ntz"))
