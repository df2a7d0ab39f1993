"""CSV files held as text, and deliveries taken back. All files and trips are made up for the tests."""

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from tests.compare import data_dir
from tests.trips import T0
from tripstack.operators import clean
from tripstack.plans.file_load import TEXT_COLUMNS, file_loader, load_files
from tripstack.session import new_workspace
from tripstack.sources.csv_text import csv_records, judge_files
from tripstack.sources.store import LayerStore
from tripstack.sources.tables import read_table

HEADER = ",".join(clean.REQUIRED_COLUMNS)
FILE_SCHEMA = "source_file string, arrived_at timestamp, content string"


def line(trip_id, zone="Zone A", fare="10", more=""):
    return f"{trip_id},2025-01-02 09:00:00,2025-01-02 09:15:00,{zone},Zone B,1,2,{fare},2{more}"


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_records_equal_a_plain_csv_reader(spark):
    """Every whole file of the dirty sample, read with the standard library."""
    files = read_table(spark, data_dir("odd"), "trip_files")
    records = csv_records(files, TEXT_COLUMNS).persist()
    whole = {(r["source_file"], r["arrived_at"]) for r in records.where("line_no = 0 AND NOT broken_quotes").collect()}
    got, expected = {}, {}
    for r in records.where("line_no > 0").collect():
        got.setdefault((r["source_file"], r["arrived_at"]), []).append((r["line_no"], *[r[c] for c in TEXT_COLUMNS]))
    for f in files.collect():
        found = [r for r in csv.reader(io.StringIO(f["content"].removeprefix("\ufeff"), newline="")) if r]
        named = [dict(zip(found[0], r)) for r in found[1:]]
        expected[f["source_file"], f["arrived_at"]] = [(i, *[r.get(c) or None for c in TEXT_COLUMNS]) for i, r in enumerate(named, 1)]
    assert len(whole) >= files.count() - 2
    for key in whole:
        assert sorted(got.get(key, [])) == expected[key], key


def test_odd_files(spark):
    long_text = "x" * 200_000 + '""' * 50_000
    files = {
        "good.csv": f'\ufeff{HEADER},note\r\n\r\n{line("A", chr(34) + "The " + chr(34) * 2 + "Hub" + chr(34) * 2 + ", East" + chr(34))},"a\r\n\nb"\r\n',
        "long.CSV": f'{HEADER}\n{line("B", chr(34) + long_text + chr(34))}',
        "wide.csv": f"{HEADER}\n{line('C')},1\n",
        "open.csv": f'{HEADER}\n{line("D")}\n"E,1\n',
        "less.csv": "trip_id,Fare_amount\nF,1\n",
        "none.csv": "",
        "null.csv": None,
        "text.txt": f"{HEADER}\n{line('G')}\n",
        "short.csv": f"{HEADER}\nH,2025-01-02 09:00:00\n",
    }
    df = spark.createDataFrame([(name, T0, text) for name, text in files.items()], FILE_SCHEMA)
    records = csv_records(df, TEXT_COLUMNS).persist()
    refusals = {r["source_file"]: r["refusal"] for r in judge_files(records, clean.REQUIRED_COLUMNS).collect()}
    assert refusals == {
        "good.csv": None, "long.CSV": None, "short.csv": None, "wide.csv": "LongRecordError", "open.csv": "OpenQuoteError",
        "less.csv": "MissingColumnsError", "none.csv": "MissingColumnsError", "null.csv": "MissingColumnsError",
        "text.txt": "UnsupportedSourceError",
    }
    zones = {r["trip_id"]: (r["pickup_zone"], r["further_columns"]) for r in records.where("line_no > 0").collect()}
    assert zones["A"] == ('The "Hub", East', '{"note":"a\\r\\n\\nb"}')
    assert zones["B"] == (long_text.replace('""', '"'), None)
    assert zones["H"] == (None, None)


def test_file_load_refuses_whole_files_and_resumes(spark):
    loader = file_loader(LayerStore(spark, new_workspace(spark, "test-files")))
    first = f"{HEADER},note\n{line('A')},new\n{line('B')},\n"
    files = spark.createDataFrame([
        ("a.csv", at(0), first), ("b.csv", at(1), f"{HEADER}\n{line('A', fare='20')}\n{line('C')},1\n"), ("c.csv", at(2), first),
        ("d.csv", at(3), f"{HEADER}\n{line('B', fare='-1')}\n"),
    ], FILE_SCHEMA)
    assert [r.error_type for r in load_files(loader, files)] == [None, "LongRecordError", None, "EmptyBatchError"]
    stored = rows(loader.silver().select("trip_id", "fare_amount", "source_file", F.get_json_object("further_columns", "$.note")))
    assert stored == [("A", 10.0, "c.csv", "new"), ("B", 10.0, "c.csv", None)]
    assert loader.archive_index().count() == 1
    assert {r["source_byte_count"] for r in loader.summaries().collect()} == {len(first)}
    assert {r["error_type"] for r in loader.attempts().where("status = 'failed'").collect()} == {"LongRecordError", "EmptyBatchError"}
    assert load_files(loader, files) == []
