"""Keyed tables: merges that touch some partitions, repeated deliveries and mart refreshes."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from fixtures import day_record, day_records
from helpers import sf_dir
from panelcast.sources import writers

KEYED = "k string, v string"
FIRST_LETTER = "left(k, 1)"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def landed(spark, work_dir):
    """A small folder of tables: two months of regular files and a corrected day (made-up values)."""
    lines = [day_record("hourly_2024/m01.csv", i + 2, ("2024", "1", str(10 + i))) for i in range(2)]
    lines += [day_record("hourly_2024/m02.csv", i + 2, ("2024", "2", str(10 + i))) for i in range(2)]
    lines += [day_record("hourly_2024/zz_republished_2024.csv", 2, ("2024", "2", "10"), values=["99"] + [str(10 + i) for i in range(1, 24)]),
              day_record("hourly_2024/zz_republished_2024.csv", 3, ("2024", "2", "11")),
              day_record("hourly_2024/zz_republished_2024.csv", 4, ("2024", "2", "12"))]
    folder = os.path.join(work_dir, "landed")
    day_records(spark, lines).write.parquet(f"{folder}/aq_day_records.parquet")
    catalogue = pq.read_schema(os.path.join(sf_dir("sf0.001"), "station_catalogue.parquet")).names
    station = {"source_file": "stations.csv", "line_number": 2, "codigo": "28079004", "estacion": "Plaza", "no2": "X"}
    (spark.createDataFrame([tuple(station.get(c) for c in catalogue)],
                           ", ".join(f"{c} {'long' if c == 'line_number' else 'string'}" for c in catalogue))
     .write.parquet(f"{folder}/station_catalogue.parquet"))
    spark.read.parquet(os.path.join(sf_dir("sf0.001"), "weather_payloads.parquet")).limit(3).write.parquet(
        f"{folder}/weather_payloads.parquet")
    return folder


def test_merge_leaves_other_partitions_their_files(spark, work_dir):
    path = os.path.join(work_dir, "t")
    writers.upsert_snapshot(spark.createDataFrame([("a1", "x"), ("a2", "x"), ("b1", "x")], KEYED), path, ["k"], FIRST_LETTER)
    first, before = writers.table_parts(spark, path)
    batch = spark.createDataFrame([("a2", None), ("c1", "y")], KEYED)
    merged = writers.upsert_snapshot(batch, path, ["k"], FIRST_LETTER)
    assert rows(merged) == [("a1", "x"), ("a2", None), ("b1", "x"), ("c1", "y")]
    _, after = writers.table_parts(spark, path)
    assert after["b"] == before["b"] and after["a"] != before["a"]
    assert set(writers.changed_parts(spark, path, first)) == {"a", "c"}
    assert rows(writers.upsert_snapshot(batch, path, ["k"], FIRST_LETTER)) == rows(writers.read_snapshot(spark, path))
    last = writers.table_parts(spark, path)
    writers.upsert_snapshot(batch.limit(0), path, ["k"], FIRST_LETTER)
    assert writers.table_parts(spark, path) == last
    with pytest.raises(ValueError, match="other partitions"):
        writers.upsert_snapshot(batch, path, ["k"])
