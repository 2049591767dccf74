"""Precision and failure cases worked out by hand."""

from __future__ import annotations

import os
import statistics
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.functions.numbers import mean_half_even, parse_json_number
from panelcast.operators import features as ft
from panelcast.plans import forecast
from panelcast.session import checkpoint_root
from panelcast.sources import writers


def test_rolling_statistics_keep_small_steps(spark):
    values = [1e-5 * (i % 7) + (i // 100) for i in range(200)]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "t int, no2_ug_m3 double")
    got = ft.with_rolling_statistics(rows, Window.orderBy("t")).orderBy("t").collect()
    for n in ft.ROLLING:
        assert got[n - 1][f"no2_roll_mean_{n}h"] is None
        for i in range(n, 200, 13):
            assert got[i][f"no2_roll_mean_{n}h"] == pytest.approx(statistics.fmean(values[i - n:i]), rel=1e-12)
            assert got[i][f"no2_roll_std_{n}h"] == pytest.approx(statistics.stdev(values[i - n:i]), rel=1e-9)


def test_rounded_mean_of_ties_small_and_huge_values(spark):
    rows = [("tie down", 0.12), ("tie down", 0.13), ("tie up", 0.13), ("tie up", 0.14), ("fine", 0.00501),
            ("fine", 0.00499), ("fine", 0.00501), ("huge", 1e20), ("huge", 3e20), ("none", None)]
    got = dict(spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(mean_half_even("v")).collect())
    assert got == {"tie down": 0.12, "tie up": 0.14, "fine": 0.01, "huge": 2e20, "none": None}


def test_json_numbers_with_exponents(spark):
    texts = ["5e-05", "1E3", "-2.5", "7", ".5", "1d", "NaN", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_json_number("t")).collect()
    assert [r[0] for r in rows] == [5e-05, 1000.0, -2.5, 7.0, None, None, None, None]


def test_unreadable_log_stops_an_upsert(spark, work_dir, monkeypatch):
    path = os.path.join(work_dir, "table")
    writers.upsert_snapshot(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path, ["k"])
    batch = spark.createDataFrame([(2, "c")], "k int, v string")

    def broken(self, *paths):
        raise AnalysisException("storage does not answer", errorClass="PATH_UNREACHABLE")

    with monkeypatch.context() as m:
        m.setattr(type(spark.read), "parquet", broken)
        with pytest.raises(AnalysisException):
            writers.upsert_snapshot(batch, path, ["k"])
    assert writers.read_snapshot(spark, path).count() == 2
    writers.upsert_snapshot(batch, path, ["k"])
    assert dict(writers.read_snapshot(spark, path).collect()) == {1: "a", 2: "c"}


def test_second_writer_on_the_same_base_fails(spark, work_dir):
    path = os.path.join(work_dir, "table")
    rows = spark.range(3)
    writers.write_snapshot(rows, path, after=0)
    with pytest.raises(AnalysisException):
        writers.write_snapshot(rows.limit(1), path, after=0)
    assert writers.read_snapshot(spark, path).count() == 3


def test_horizon_without_rows_is_an_error(spark):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    empty = spark.createDataFrame([(1, "s", start, start + timedelta(hours=1), 1.0)],
                                  "horizon_hours int, station_id string, prediction_created_at timestamp, "
                                  "target_at timestamp, target_no2_ug_m3 double").where(F.lit(False))
    with pytest.raises(ValueError, match="horizon 24: 0"):
        forecast.build_folds(empty, horizons=(24,))


def test_cluster_without_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
