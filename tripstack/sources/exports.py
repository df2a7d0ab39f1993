"""Text exports that lose nothing: CSV that keeps null, empty and odd text apart, and JSON with null fields.

Every task writes its own part file, with a header each, so no export passes through one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Quotes are doubled, an empty text is quoted and a null is not, spaces stay, and numbers keep their names.
_CSV = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
_CSV_READ = _CSV | {"multiLine": True, "nanValue": "NaN", "positiveInf": "Infinity", "negativeInf": "-Infinity"}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**_CSV).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export of :func:`write_csv` back, equal to what was written.

    The reader takes an empty text for a null, so a mark that no data can hold stands for it meanwhile.
    """
    mark = uuid.uuid4().hex
    rows = spark.read.schema(schema).options(**_CSV_READ | {"emptyValue": mark}).csv(path)
    return rows.select(*[F.when(F.col(c) != mark, F.col(c)).when(F.col(c) == mark, "").alias(c) if t == "string" else c for c, t in rows.dtypes])


def write_json(df: DataFrame, path: str) -> None:
    """One JSON object a line; null fields are written too."""
    df.write.options(ignoreNullFields=False, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
