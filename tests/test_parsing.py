import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.trips import batch, trip
from tripstack.functions import parse_decimal_text, parse_wall_clock, round_half_away
from tripstack.operators import clean
from tripstack.sources.tables import MissingColumnsError


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-01-02 09:00", dt.datetime(2025, 1, 2, 9, 0)),
        ("2025-01-02 09:00:05", dt.datetime(2025, 1, 2, 9, 0, 5)),
        ("2025-01-02 09:00:05.123456", dt.datetime(2025, 1, 2, 9, 0, 5, 123456)),
        ("2025-01-02 09:00:05.1", dt.datetime(2025, 1, 2, 9, 0, 5, 100000)),
        ("2025-01-02 09:00:05.1234567", None),
        ("2025-02-30 10:00:00", None),
        ("2025-01-02 24:00:00", None),
        ("2025-01-02 09:00\n", None),
        ("2025-01-02T09:00:00", None),
        (" 2025-01-02 09:00", None),
        ("2025-01-02 09:00:00+02:00", None),
        ("01/14/2025 08:05", None),
        ("2025-1-2 09:00:00", None),
        ("bad", None),
        ("", None),
        (None, None),
    ],
)
def test_wall_clock_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_wall_clock("s").alias("t")).first()["t"]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12.5", 12.5), (" 2.5 ", 2.5), ("\t3\t", 3.0), ("\u00a04\u00a0", 4.0), ("1e3", 1000.0), (".5", 0.5),
        ("-7", -7.0), ("12,50", None), ("abc", None), ("inf", None), ("-inf", None), ("Infinity", None),
        ("NaN", None), ("1.0d", None), ("0x10", None), ("1e999", None), ("", None), (None, None),
    ],
)
def test_decimal_text_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_decimal_text("s").alias("x")).first()["x"]
    assert got == expected


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.5,), (-2.5,), (1.234,), (float("inf"),), (None,)], "x double")
    got = [r["r"] for r in df.select(round_half_away("x", 2).alias("r")).collect()]
    assert got[:5] == [0.13, -0.13, 2.5, -2.5, 1.23]
    assert got[5] == float("inf") and got[6] is None


def test_validity_rules_and_blank_ids(spark):
    rows = [
        trip(" "), trip("\t"), trip("\u00a0"), trip(None), trip(""),  # blank or missing IDs
        trip(" a"), trip("a"),  # a leading space makes a distinct ID
        trip("rev", dropoff="2025-01-02 08:59:00"),  # drop-off before pickup
        trip("same", dropoff="2025-01-02 09:00:00"),  # drop-off equal to pickup
        trip("zero-dist", distance="0"), trip("neg-fare", fare="-1"), trip("nan-fare", fare="NaN"),
        trip("inf-dist", distance="inf"), trip("no-zone", zone=None),
        trip("zero-fare", fare="0"), trip("neg-tip", tip="-3"), trip("inf-tip", tip="Infinity"),
        trip("no-tip", tip=None), trip("no-pax", passengers="NA"),
        trip("subsecond", pickup="2025-01-02 09:00:00.250", dropoff="2025-01-02 09:00:00.750"),
    ]
    out = {r["trip_id"]: r for r in clean.clean_trips(batch(spark, rows)).collect()}
    assert set(out) == {" a", "a", "zero-fare", "neg-tip", "inf-tip", "no-tip", "no-pax", "subsecond"}
    assert out["zero-fare"]["revenue"] == 2.0
    assert out["neg-tip"]["revenue"] == 7.0
    assert out["inf-tip"]["revenue"] == 10.0 and out["inf-tip"]["tip_amount"] is None
    assert out["no-pax"]["passenger_count"] is None
    assert out["subsecond"]["trip_minutes"] == pytest.approx(0.5 / 60)
    assert out["a"]["trip_minutes"] == 15.0


@pytest.mark.parametrize("hour, peak", [(0, 0), (6, 0), (7, 1), (9, 1), (10, 0), (15, 0), (16, 1), (19, 1), (20, 0)])
def test_peak_hour_edges(spark, hour, peak):
    t = f"2025-01-02 {hour:02d}:30:00"
    row = clean.clean_trips(batch(spark, [trip("p", pickup=t, dropoff=f"2025-01-02 {hour:02d}:45:00")])).first()
    assert row["pickup_hour"] == hour and row["is_peak"] == peak


def test_last_valid_row_wins(spark):
    rows = [trip("A", fare="10"), trip("A", fare="12", distance="-5"), trip("B", fare="5"), trip("B", fare="6")]
    out = {r["trip_id"]: r["fare_amount"] for r in clean.clean_trips(batch(spark, rows)).collect()}
    assert out == {"A": 10.0, "B": 6.0}


def test_missing_columns_are_named(spark):
    df = batch(spark, [trip("A")]).drop("trip_id", "fare_amount")
    with pytest.raises(MissingColumnsError) as e:
        clean.clean_trips(df)
    assert "['fare_amount', 'trip_id']" in str(e.value)


def test_admission_reasons(spark):
    good = batch(spark, [trip("A")], source_file="a.csv")
    txt = batch(spark, [trip("B")], source_file="b.TXT")
    bad = batch(spark, [trip("C", fare="-1")], source_file="c.PARQUET")
    out = {r["source_file"]: r for r in clean.admit_batches(good.unionByName(txt).unionByName(bad)).collect()}
    assert out["a.csv"]["admitted"] and out["a.csv"]["reason"] is None
    assert out["b.TXT"]["reason"] == "unsupported_suffix"
    assert out["c.PARQUET"]["reason"] == "no_valid_rows" and out["c.PARQUET"]["valid_rows"] == 0


def test_csv_batch_keeps_ids_verbatim_and_line_order(spark, tmp_path):
    path = tmp_path / "trips_2025-01-02.csv"
    header = "trip_id,pickup_datetime,dropoff_datetime,pickup_zone,dropoff_zone,passenger_count,trip_distance,fare_amount,tip_amount\n"
    lines = [f"00{i},2025-01-02 09:00,2025-01-02 09:1{i % 10},Z,Y,1,2,{10 + i},1\n" for i in range(5)]
    path.write_text(header + "".join(lines) + "001,2025-01-02 09:00,2025-01-02 09:20,Z,Y,1,2,99,1\n")
    from tripstack.sources.tables import read_batch_file

    raw = read_batch_file(spark, str(path))
    assert sorted(r["line_no"] for r in raw.collect()) == list(range(1, 7))
    out = {r["trip_id"]: r["fare_amount"] for r in clean.clean_trips(raw, order=("line_no",)).collect()}
    assert out["001"] == 99.0 and out["000"] == 10.0


def test_unsupported_batch_file_is_refused(spark, tmp_path):
    from tripstack.sources.tables import UnsupportedSourceError, read_batch_file

    p = tmp_path / "trips.txt"
    p.write_text("trip_id\nA\n")
    with pytest.raises(UnsupportedSourceError):
        read_batch_file(spark, str(p))


def test_coercion_keeps_every_row(spark):
    rows = [trip("A"), trip("A"), trip(None, pickup="bad", fare="abc")]
    assert clean.coerce_trip_records(batch(spark, rows)).count() == 3
    assert clean.coerce_trip_records(batch(spark, rows)).filter(F.col("fare_amount").isNull()).count() == 1
