"""Text exports and batch files keep every value, on made-up names."""

from tripstack.session import new_workspace
from tripstack.sources.exports import read_csv, write_csv, write_json
from tripstack.sources.tables import read_batch_file

NAMES = ["The \"Hub\", East", "two\nlines", "two\r\nlines", "", None, " outer  spaces ", "back\\slash", "\"", "null", "a,b", "Ünï", "\\\"x"]


def test_csv_comes_back_unchanged(spark):
    numbers = [0.1, -0.0, float("nan"), float("inf"), float("-inf"), None, 1e300, 5e-324, 1 / 3, 2.0, 123456789.123456, 7.0]
    rows = spark.createDataFrame(list(zip(NAMES, numbers, strict=True)), "zone string, x double")
    folder = new_workspace(spark, "test-export")
    write_csv(rows.repartition(3), f"{folder}/csv")
    back = read_csv(spark, f"{folder}/csv", "zone string, x double")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))
    write_json(rows.where("zone IS NULL"), f"{folder}/json")
    assert spark.read.text(f"{folder}/json").first().value == '{"zone":null,"x":"-Infinity"}'


def test_batch_file_with_quotes_and_line_breaks(spark, tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text('trip_id,pickup_zone,note\n1,"The ""Hub"", East",x\n2,"two\nlines",y\n003,plain,\n')
    rows = [tuple(r) for r in read_batch_file(spark, str(path)).orderBy("line_no").collect()]
    assert rows == [("1", 'The "Hub", East', "x", 1), ("2", "two\nlines", "y", 2), ("003", "plain", None, 3)]
