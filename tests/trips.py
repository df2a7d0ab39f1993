"""Builders of small raw trip batches for tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = (
    "source_file string, arrived_at timestamp, line_no bigint, trip_id string, pickup_datetime string, "
    "dropoff_datetime string, pickup_zone string, dropoff_zone string, passenger_count string, "
    "trip_distance string, fare_amount string, tip_amount string, payment_type string"
)

T0 = dt.datetime(2025, 1, 10, 3, 0, tzinfo=dt.timezone.utc)


def trip(trip_id, pickup="2025-01-02 09:00:00", dropoff="2025-01-02 09:15:00", zone="Zone A",
         distance="2", fare="10", tip="2", dropoff_zone="Zone B", passengers="1", payment=None) -> dict:
    return dict(trip_id=trip_id, pickup_datetime=pickup, dropoff_datetime=dropoff, pickup_zone=zone,
                dropoff_zone=dropoff_zone, passenger_count=passengers, trip_distance=distance,
                fare_amount=fare, tip_amount=tip, payment_type=payment)


def batch(spark, rows: list[dict], source_file="trips_2025-01-02.csv", arrived_at=T0):
    recs = [
        (source_file, arrived_at, i + 1, r["trip_id"], r["pickup_datetime"], r["dropoff_datetime"],
         r["pickup_zone"], r["dropoff_zone"], r["passenger_count"], r["trip_distance"], r["fare_amount"],
         r["tip_amount"], r["payment_type"])
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(recs, RAW_SCHEMA)
