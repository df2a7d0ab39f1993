"""Raw-file profile: hashed keys, the insert-only archive and the per-file load."""

import datetime as dt
import hashlib
import re

from pyspark.sql import functions as F

from tripstack.operators import tlc

RAW = (
    "source_file string, landed_at timestamp, vendorid int, TPEP_PICKUP_DATETIME timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double, pulocationid int, "
    "dolocationid int, fare_amount double, tip_amount double"
)
L0 = dt.datetime(2025, 2, 10, tzinfo=dt.timezone.utc)


def rows(spark, recs):
    return spark.createDataFrame(recs, RAW)


def rec(file, landed, vendor=1, pu=dt.datetime(2025, 1, 5, 8, 0, 0), do=dt.datetime(2025, 1, 5, 8, 20, 0),
        pax=1.0, dist=3.0, pul=142, dol=7, fare=15.0, tip=2.0):
    return (file, landed, vendor, pu, do, pax, dist, pul, dol, fare, tip)


def test_trip_key_text_form(spark):
    df = rows(spark, [rec("/x/2025-01/a.parquet", L0), rec("/x/2025-01/a.parquet", L0, vendor=None,
                                                          pu=dt.datetime(2025, 1, 5, 8, 0, 0, 120000))])
    keys = {(r["VendorID"], r["tpep_pickup_datetime"]): r["trip_id"] for r in tlc.trip_keys(df).collect()}
    want1 = hashlib.sha256(b"1|2025-01-05 08:00:00|2025-01-05 08:20:00|142|7").hexdigest()
    want2 = hashlib.sha256(b"<null>|2025-01-05 08:00:00.12|2025-01-05 08:20:00|142|7").hexdigest()
    assert keys[(1, dt.datetime(2025, 1, 5, 8, 0))] == want1
    assert keys[(None, dt.datetime(2025, 1, 5, 8, 0, 0, 120000))] == want2


def test_trips_are_chosen_with_one_sort_and_no_content_hash(spark):
    valid = tlc.valid_trips(rows(spark, [rec("/t/a.parquet", L0), rec("/t/b.parquet", L0, fare=9.0), rec("/t/b.parquet", L0, fare=11.0)]))
    chosen = tlc.latest_trips(valid, first_file=F.min("source_file"))
    assert [(r["source_file"], r["fare_amount"], r["first_file"]) for r in chosen.collect()] == [("/t/b.parquet", 11.0, "/t/a.parquet")]
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1 and "record_hash" not in plan
