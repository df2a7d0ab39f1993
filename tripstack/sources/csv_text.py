"""Records of CSV files whose whole text lies in a table, one row per file.

Commas separate fields. Inside double quotes, commas and line breaks are text, and two quotes mean one. LF or CRLF
ends a record. Blank lines and a leading byte-order mark do not count. An empty field is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.sources.tables import LongRecordError, MissingColumnsError, OpenQuoteError, UnsupportedSourceError

# Possessive throughout, so that a long field or record needs neither backtracking nor stack.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\n][^,\n]*+)?+'
RECORD = rf"{FIELD}(?:,{FIELD})*+(?:\r?\n|\z)"

#: Byte-order mark.
MARK = "\ufeff"
#: JSON object of the fields whose columns were not asked for.
FURTHER = "further_columns"


def _fields(record: Column) -> Column:
    def text(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1)), text)


def csv_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per record of each file (``source_file``, ``arrived_at``, ``content``), numbered from 1 in ``line_no``.

    The header says which field belongs to which of ``columns``; a column that it lacks is null, and of two with one
    name the first counts. Line 0 stands for the file itself, also for an empty one. Its ``header`` holds the column
    names, ``broken_quotes`` tells whether the text splits into records at all, and ``byte_count`` and ``sha256``
    describe the text. ``field_count`` is the number of fields of each record.
    """
    content = F.coalesce("content", F.lit(""))
    split = files.select("source_file", "arrived_at", content.alias("content")).select(
        "*", F.regexp_extract_all(F.regexp_replace("content", f"^{MARK}", ""), F.lit(RECORD), F.lit(0)).alias("_found"))
    read = F.aggregate("_found", F.lit(0), lambda n, r: n + F.length(r))
    marks = F.when(F.col("content").startswith(MARK), 1).otherwise(0)
    lines = F.filter(F.transform("_found", lambda r: F.regexp_replace(r, r"\r?\n\z", "")), lambda r: r != "")
    whole = split.select(
        "source_file", "arrived_at", (read + marks != F.length("content")).alias("_broken"),
        F.octet_length("content").cast("long").alias("_bytes"), F.sha2("content", 256).alias("_sha256"), lines.alias("_lines"),
    ).withColumn("header", F.coalesce(_fields(F.get("_lines", F.lit(0))), F.array().cast("array<string>")))
    each = whole.select("*", F.posexplode_outer("_lines").alias("_line", "_text")).withColumn("_fields", _fields(F.col("_text")))

    def field(name: Column) -> Column:
        return F.get("_fields", (F.array_position("header", name) - 1).cast("int"))

    known = F.array(*[F.lit(c) for c in columns])
    names = F.array_compact(F.array_except("header", known))
    line = F.coalesce("_line", F.lit(0)).cast("long")

    def of_file(column: str) -> Column:
        return F.when(line == 0, F.col(column))

    return each.select(
        "source_file", "arrived_at", line.alias("line_no"), *[field(F.lit(c)).alias(c) for c in columns],
        F.when(F.size(names) > 0, F.to_json(F.map_from_arrays(names, F.transform(names, field)))).alias(FURTHER),
        F.coalesce(F.size("_fields"), F.lit(0)).alias("field_count"), of_file("header").alias("header"),
        of_file("_broken").alias("broken_quotes"), of_file("_bytes").alias("byte_count"), of_file("_sha256").alias("sha256"),
    )


def judge_files(records: DataFrame, required: Sequence[str]) -> DataFrame:
    """Per file its byte count and SHA-256, and in ``refusal`` the error for which it must not be loaded, or null."""
    per_file = records.groupBy("source_file", "arrived_at").agg(
        F.max("byte_count").alias("byte_count"), F.max("sha256").alias("sha256"), F.max("broken_quotes").alias("_broken"),
        F.max("header").alias("_header"), F.max("field_count").alias("_longest"),
    )
    missing = F.size(F.array_except(F.array(*[F.lit(c) for c in required]), "_header")) > 0
    refusal = (
        F.when(~F.lower("source_file").endswith(".csv"), UnsupportedSourceError.__name__)
        .when(F.col("_broken"), OpenQuoteError.__name__)
        .when(missing, MissingColumnsError.__name__)
        .when(F.col("_longest") > F.size("_header"), LongRecordError.__name__)
    )
    return per_file.select("source_file", "arrived_at", "byte_count", "sha256", refusal.alias("refusal"))
