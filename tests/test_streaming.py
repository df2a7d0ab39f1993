"""Streaming load: deliveries landing as files, a stop midway, restart from the checkpoint."""

import datetime as dt

import pytest
from tripstack.jobs.streaming import streaming_tlc_bronze


class Interrupt(RuntimeError):
    pass


def test_archive_stream_reads_a_table_of_several_part_files(spark, data_root, tmp_path):
    landed = spark.read.parquet(f"{data_root}/sf0.001/tlc_records.parquet")
    landed.repartition(3).write.parquet(str(tmp_path / "tlc_records.parquet"))
    expected = landed.drop("source_file", "landed_at").distinct().count()
    assert streaming_tlc_bronze(spark, str(tmp_path)).count() == expected
