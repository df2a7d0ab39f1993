"""The files that a desktop report and audit readers take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.jobs.health import health_report
from tripstack.operators import health
from tripstack.operators.metrics import GOLD_COLUMNS, GOLD_SCHEMA
from tripstack.operators.ordering import write_in_order
from tripstack.session import new_workspace
from tripstack.sources.exports import read_csv, write_csv, write_json
from tripstack.sources.tables import read_table


def export_reports(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write ``daily_zones`` and ``latest_checks`` as sorted CSV, ``run_history`` and ``health`` as JSON to a new folder."""
    by_zone = read_table(spark, tables_dir, "zone_day_metrics").select(*GOLD_COLUMNS).orderBy("pickup_date", "pickup_zone")
    write_csv(by_zone, f"{folder}/daily_zones")
    write_csv(health.quality_detail(read_table(spark, tables_dir, "quality_results")).orderBy("check_name"), f"{folder}/latest_checks")
    write_json(read_table(spark, tables_dir, "run_summaries"), f"{folder}/run_history")
    write_json(health_report(spark, tables_dir), f"{folder}/health")


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all report files and read the daily zone figures back, with their places in the file."""
    folder = new_workspace(spark, "reports")
    export_reports(spark, tables_dir, folder)
    back = read_csv(spark, f"{folder}/daily_zones", GOLD_SCHEMA)
    placed = write_in_order(back, [F.col("pickup_date").asc(), F.col("pickup_zone").asc()], f"{folder}/places")
    return placed.select("position", *GOLD_COLUMNS)


REPORT_EXPORT_SQL = f"""
SELECT rank() OVER (ORDER BY pickup_date, pickup_zone) AS position, {', '.join(GOLD_COLUMNS)} FROM zone_day_metrics"""
