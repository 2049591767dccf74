"""Sinks and stateful jobs: snapshots, upserts, weather rules, streaming restart."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fixtures import day_records
from panelcast.operators import weather as wx
from panelcast.sources import writers


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark, work_dir):
    path = os.path.join(work_dir, "stations")
    old = spark.createDataFrame([("1", "Old name", "Street 1"), ("2", "Other", "Road 2")],
                                "station_id string, station_name string, address string")
    new = spark.createDataFrame([("1", "New name", None), ("3", "Third", "Lane 3")],
                                "station_id string, station_name string, address string")
    writers.write_snapshot(old, path)
    once = sorted(writers.upsert_snapshot(new, path, ["station_id"]).collect())
    twice = sorted(writers.upsert_snapshot(new, path, ["station_id"]).collect())
    assert once == twice
    assert [tuple(r) for r in once] == [("1", "New name", None), ("2", "Other", "Road 2"),
                                        ("3", "Third", "Lane 3")]


def test_snapshot_reader_sees_newest_committed_version(spark, work_dir):
    path = os.path.join(work_dir, "snap")
    writers.write_snapshot(spark.range(3), path)
    writers.write_snapshot(spark.range(5), path)
    assert writers.read_snapshot(spark, path).count() == 5


def test_year_partition_replaces_only_its_year(spark, work_dir):
    path = os.path.join(work_dir, "readings")
    a = spark.createDataFrame([("s", 2024, 1.0), ("s", 2025, 2.0)], "k string, source_year int, v double")
    for year in (2024, 2025):
        writers.write_year_partition(a.where(F.col("source_year") == year), path, year)
    b = spark.createDataFrame([("s", 2025, 3.0)], "k string, source_year int, v double")
    writers.write_year_partition(b, path, 2025)
    with pytest.raises(ValueError, match="no row for 2024"):
        writers.write_year_partition(b.where("source_year = 2024"), path, 2024)
    rows = sorted((r.source_year, r.v) for r in spark.read.parquet(path).collect())
    assert rows == [(2024, 1.0), (2025, 3.0)]


def _payload(times, temps, extra_missing=None):
    hourly = {"time": times}
    for v in wx.WEATHER_VARIABLES:
        hourly[v] = temps
    if extra_missing:
        hourly.pop(extra_missing)
    import json
    return json.dumps({"latitude": 40.41, "longitude": -3.70, "hourly": hourly})


def test_weather_rules(spark):
    docs = spark.createDataFrame([
        (1, datetime(2025, 1, 3), "2024-01-01", "2024-01-01", 40.4, -3.7,
         _payload(["2024-01-01T00:00", "2024-01-01T00:00", "2024-01-01T01:00"], [1.0, 2.0, 3.0])),
        (2, datetime(2025, 1, 4), "2024-01-01", "2024-01-01", 40.4, -3.7,
         _payload(["2024-01-01T01:00", "2024-02-30T01:00"], [9.0, 9.5])),
        (3, datetime(2025, 1, 5), "2024-05-10", "2024-05-01", 40.4, -3.7,
         '{"error": true, "reason": "made-up error for the test"}'),
        (4, datetime(2025, 1, 5), "2024-01-01", "2024-01-01", 40.4, -3.7,
         _payload(["2024-01-01T05:00"], [1.0], extra_missing="precipitation")),
    ], "doc_id long, fetched_at timestamp, request_start string, request_end string, "
       "request_latitude double, request_longitude double, payload string")
    rows = {r.observed_at.hour: r.temperature_2m for r in wx.normalize_weather(docs).collect()}
    assert rows == {0: 1.0, 1: 9.0}
    rejected = {r.doc_id: r.reason for r in wx.rejected_weather_documents(docs).collect()}
    assert rejected == {3: "reversed_range", 4: "missing_variable"}


def test_partitioned_read_prunes_years_and_union_keeps_duplicates(spark, work_dir):
    from panelcast.sources.tables import read_partitioned, union_batches
    path = os.path.join(work_dir, "parts")
    a = spark.createDataFrame([("s", 2024, 1.0), ("s", 2025, 2.0)], "k string, source_year int, v double")
    for year in (2024, 2025):
        writers.write_year_partition(a.where(F.col("source_year") == year), path, year)
    assert read_partitioned(spark, path, years=[2025]).count() == 1
    with pytest.raises(FileNotFoundError):
        read_partitioned(spark, os.path.join(work_dir, "absent"))
    both = union_batches([a, a.drop("v")])
    assert both.count() == 4 and both.where("v IS NULL").count() == 2
