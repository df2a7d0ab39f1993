"""Places of rows in a global order, without one task that sorts them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def write_in_order(df: DataFrame, order: list[Column], path: str) -> DataFrame:
    """Write a table sorted, one range of the order per file, and read it back with ``position``.

    The file names ascend with the ranges. ``position`` is 1 plus the number of rows that sort before; equal rows share
    it. Rows equal in all of ``order`` always fall in the same range, so a rank within the range plus the rows of
    earlier ranges gives it.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    sorted_rows.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.schema(f"{df.schema.toDDL()}, _range int").parquet(path)
    sizes = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    rank = F.rank().over(Window.partitionBy("_range").orderBy(*order))
    return stored.withColumn("_rank", rank).join(offsets, "_range").select(
        *df.columns, (F.col("_before") + F.col("_rank")).cast("long").alias("position")
    )


def silver_order() -> list[Column]:
    """Pickup order of the trip layer, missing times last."""
    return [F.col("pickup_datetime").asc_nulls_last(), F.col("trip_id").asc()]


def gold_order() -> list[Column]:
    """The daily aggregate by date, busiest zone first, missing counts last."""
    return [F.col("pickup_date").asc(), F.col("trip_count").desc_nulls_last(), F.col("pickup_zone").asc()]
