"""Reading landed tables and single batch files.

A landed table is one Parquet dataset named ``<name>.parquet`` under a tables
folder.  A batch file is a headered CSV or a Parquet file, picked by its suffix
(case ignored); any other suffix is refused before anything is read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SUPPORTED_SUFFIXES = (".csv", ".parquet")


class MissingColumnsError(ValueError):
    """A batch lacks required columns; the message lists them sorted."""


class UnsupportedSourceError(ValueError):
    """A batch file has a suffix the loader does not read."""


class EmptyBatchError(ValueError):
    """A batch has no rows, or no row passes validation."""


class OpenQuoteError(ValueError):
    """A quote of a CSV file stays open, or text follows a closing quote."""


class LongRecordError(ValueError):
    """A record of a CSV file has more fields than its header."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table_if_present(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """The same, or None if there is no such table."""
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def supported_suffix(path: Column) -> Column:
    """True when a file name ends in .csv or .parquet, case ignored."""
    lower = F.lower(path)
    return lower.endswith(".csv") | lower.endswith(".parquet")


def require_columns(df: DataFrame, required: Iterable[str], *, ignore_case: bool = False) -> DataFrame:
    """Fail at plan time when columns are missing, naming them in sorted order."""
    have = {c.lower() for c in df.columns} if ignore_case else set(df.columns)
    missing = sorted(c for c in required if (c.lower() if ignore_case else c) not in have)
    if missing:
        raise MissingColumnsError(f"missing required columns: {missing}")
    return df


def resolve_columns(df: DataFrame, wanted: Iterable[str]) -> dict[str, str]:
    """Map each wanted name to the frame's actual column, matching case-insensitively."""
    by_lower = {c.lower(): c for c in df.columns}
    return {w: by_lower[w.lower()] for w in wanted if w.lower() in by_lower}


def read_batch_file(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read one batch file as landed, with a ``line_no`` giving its input order.

    CSV is read with a header and every column as text, so IDs such as ``001``
    stay verbatim. Quoted fields may hold commas, doubled quotes and line breaks.  ``line_no`` is 1-based;
    it is computed per file split and offset by the row counts of earlier splits. A CSV file is split only
    with ``line_breaks=False``, for files known to have none inside fields.
    """
    if not path.lower().endswith(SUPPORTED_SUFFIXES):
        raise UnsupportedSourceError(f"unsupported batch file suffix: {path}")
    if path.lower().endswith(".csv"):
        df = spark.read.options(header=True, quote='"', escape='"', multiLine=line_breaks).csv(path)
    else:
        df = spark.read.parquet(path)
    return with_line_numbers(df)


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Number rows 1.. in file order: by file, split start, then position in the split."""
    data_cols = df.columns
    tagged = df.select(
        *data_cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    in_split = F.row_number().over(Window.partitionBy("_file", "_block").orderBy("_pos"))
    tagged = tagged.withColumn("_in_split", in_split)
    # One row per split: bounded by the number of splits, so the running offset is cheap.
    splits = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = splits.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_file", "_block", "_offset")
    numbered = tagged.join(F.broadcast(offsets), ["_file", "_block"])
    return numbered.select(
        *data_cols, (F.col("_offset") + F.col("_in_split")).cast("long").alias("line_no")
    )
