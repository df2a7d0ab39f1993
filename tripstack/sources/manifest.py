"""Input manifests: name, size and SHA-256 of what a run reads.

For files on storage, ``binaryFile`` hands each file to one task as a single
value, so the SHA-256 is computed on the executors (a file must stay under the
2 GiB value limit).  For a landed table of deliveries there is no file per
delivery; the manifest gives each delivery's line count, the byte size of its
lines as CSV text and its content digest, an order-independent SHA-256 over
per-line hashes that also keys the raw archive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.functions import content_hashes, csv_line_bytes

MANIFEST_COLUMNS = ("source_file_name", "source_path", "source_byte_count", "source_sha256")


def file_manifest(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per input file: name, path, byte count and SHA-256 of its bytes."""
    files = spark.read.format("binaryFile").load(list(paths))
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("source_file_name"),
        F.col("path").alias("source_path"),
        F.col("length").alias("source_byte_count"),
        F.sha2("content", 256).alias("source_sha256"),
    )


def delivery_manifest(landed: DataFrame) -> DataFrame:
    """One row per delivery of a landed table: lines, CSV byte size and content digest."""
    data_cols = [c for c in landed.columns if c not in ("source_file", "arrived_at", "line_no")]
    header_bytes = len(",".join(data_cols).encode("utf-8")) + 1
    h1, h2 = content_hashes([c for c in landed.columns if c not in ("source_file", "arrived_at")])
    per = landed.groupBy("source_file", "arrived_at").agg(
        F.count(F.lit(1)).alias("line_count"),
        (F.sum(csv_line_bytes(data_cols)) + F.lit(header_bytes)).alias("csv_byte_count"),
        F.sum(h1.cast("decimal(38,0)")).alias("_s1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_s2"),
    )
    digest = F.sha2(F.concat_ws("|", F.col("line_count").cast("string"), F.col("_s1").cast("string"),
                                F.col("_s2").cast("string")), 256)
    return per.select(
        "source_file",
        "arrived_at",
        F.col("line_count").cast("long"),
        F.col("csv_byte_count").cast("long"),
        digest.alias("content_sha256"),
        digest.alias("batch_key"),
    )
