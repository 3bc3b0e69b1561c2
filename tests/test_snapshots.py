"""Versions of merged tables: failed and repeated merges, readers, and the number of buckets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import merge

SCHEMA = "k long, v long, part string"


def rows(spark, *values):
    return spark.createDataFrame([(k, v, f"p/{k % 3}" if k % 4 else None) for k, v in values], SCHEMA)


def table(spark, path):
    return {r["k"]: r["v"] for r in merge.read_merged(spark, path, ["k", "v"], SCHEMA, "part").collect()}


def add(spark, path, *values):
    return merge.merge_latest(spark, path, rows(spark, *values), ["k", "part"], ["v"], "part", SCHEMA)


@pytest.mark.parametrize("broken", ["data", "commit"])
def test_a_merge_that_fails_midway_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch, broken):
    path = str(tmp_path / "t")
    add(spark, path, *((k, 1) for k in range(12)))
    before = table(spark, path)

    def fail(self, where, *args, **kwargs):
        if ("/commits/" in where) == (broken == "commit"):
            raise OSError("made up: the disk is gone")
        return write(self, where, *args, **kwargs)

    from pyspark.sql.readwriter import DataFrameWriter
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", fail)
    with pytest.raises(OSError):
        add(spark, path, (1, 5), (50, 5), (2, 0))
    monkeypatch.undo()
    assert table(spark, path) == before == {k: 1 for k in range(12)}
    for _ in range(2):
        touched = add(spark, path, (1, 5), (50, 5), (2, 0))
        assert table(spark, path) == before | {1: 5, 50: 5}
    assert {r["part"] for r in touched.collect()} == {"p/1", "p/2"}


def test_a_table_keeps_its_number_of_buckets(spark, tmp_path):
    path = str(tmp_path / "t")
    for n in (4, 9):
        part = merge.bucket(spark, path, ["k"], n)
        merge.merge_latest(spark, path, spark.range(40).select(F.col("id").alias("k"), F.lit(n).cast("long").alias("v"), part.alias("part")), ["k", "part"], ["v"], "part", SCHEMA)
    assert table(spark, path) == dict.fromkeys(range(40), 9)
