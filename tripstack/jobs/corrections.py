"""Jobs that load delivered files and take faulty deliveries back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.jobs.canonical import run_canonical_load
from tripstack.jobs.sql_parts import ADMISSION, COERCED_TRIP_RECORDS, clean_from
from tripstack.operators import clean
from tripstack.plans.file_load import file_loader, load_files
from tripstack.plans.withdrawal import changed_trips, withdraw
from tripstack.session import new_workspace
from tripstack.sources.store import LayerStore
from tripstack.sources.tables import read_table

#: Deliveries that arrived in this time are taken back: from the first moment to before the second.
FAULTY_FROM = dt.datetime(2025, 1, 20, tzinfo=dt.timezone.utc)
FAULTY_TO = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)


def delivery_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip layer after two weeks of deliveries are withdrawn; ``restored`` marks trips that fell back to another one."""
    loader = run_canonical_load(spark, tables_dir, "delivery-withdrawal")
    run_id = withdraw(loader, (F.col("arrived_at") >= F.lit(FAULTY_FROM)) & (F.col("arrived_at") < F.lit(FAULTY_TO)))
    changed = changed_trips(loader, run_id).select("trip_id", F.lit(True).alias("restored"))
    trips = loader.silver().join(changed, "trip_id", "left")
    return trips.select(*clean.SILVER_COLUMNS, F.coalesce("restored", F.lit(False)).alias("restored"))


_FAULTY = f"arrived_at >= TIMESTAMPTZ '{FAULTY_FROM}' AND arrived_at < TIMESTAMPTZ '{FAULTY_TO}'"

DELIVERY_WITHDRAWAL_SQL = f"""
WITH {COERCED_TRIP_RECORDS}, {ADMISSION},
admitted_rows AS (SELECT f.* FROM flagged f JOIN admission a USING (source_file, arrived_at) WHERE a.reason IS NULL),
remaining AS (SELECT * FROM admitted_rows WHERE NOT ({_FAULTY})),
sources AS (SELECT trip_id, max(arrived_at) AS arrived_at FROM admitted_rows WHERE is_valid GROUP BY trip_id)
SELECT t.*, {_FAULTY} AS restored FROM ({clean_from('remaining')}) t JOIN sources USING (trip_id)"""


def trip_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip layer after loading every delivered CSV file, with the file that each trip comes from."""
    loader = file_loader(LayerStore(spark, new_workspace(spark, "file-load")))
    load_files(loader, read_table(spark, tables_dir, "trip_files"))
    return loader.silver().select(*clean.SILVER_COLUMNS, "source_file")
