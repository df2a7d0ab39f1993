"""Build or refresh the serving mart on disk, then run its declared tests.

The mart is written as Parquet partitioned by pickup_date.  A refresh reads
the stored mart, re-aggregates the lookback window of the staging projection
and writes the delete-and-insert result to a new version folder, so the
stored version being read is never overwritten in the same job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripstack.operators import mart as mart_ops


@dataclass
class MartRun:
    mart: DataFrame
    tests: DataFrame


def _write(df: DataFrame, path: str) -> DataFrame:
    df.hint("rebalance", "pickup_date").write.mode("overwrite").partitionBy("pickup_date").parquet(path)
    # With a schema, a mart without rows reads as empty.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def build_mart(spark: SparkSession, silver: DataFrame, target: str,
               stored: DataFrame | None = None) -> MartRun:
    """Full build (``stored`` is None) or incremental refresh, written to ``target``; then the tests.

    The tests are recorded next to the mart; like a dbt build, failing tests
    are reported, not hidden, and the built mart is kept.
    """
    staging = mart_ops.staging_trips(silver)
    result = mart_ops.incremental_mart(staging, stored)
    written = _write(result, f"{target}/mart")
    tests = mart_ops.mart_column_tests(staging, written)
    tests.write.mode("overwrite").parquet(f"{target}/mart_tests")
    return MartRun(written, spark.read.parquet(f"{target}/mart_tests"))
