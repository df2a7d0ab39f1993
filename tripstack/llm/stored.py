"""Cutting a plan with a written table."""

from pyspark.sql import DataFrame


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back, even if it has no rows."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
