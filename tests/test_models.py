"""Model jobs with few trees, and forecast ranges and scores worked out by hand."""

from __future__ import annotations

import os
import threading
from datetime import datetime, timedelta

import pytest

from helpers import sf_dir
from panelcast.operators import backtest as bt
from panelcast.plans import models

DATA = sf_dir("sf0.001")
START = datetime(2024, 1, 1)


def hour(n):
    return START + timedelta(hours=n)


def test_ranges_come_from_earlier_errors(spark):
    """Station a has 101 known errors of 0 to 100; b has one, so it takes those of all stations."""
    folds = spark.createDataFrame([(1, 1, hour(0)), (1, 2, hour(200))], "horizon_hours int, fold int, validation_start timestamp")
    rows = [("a", hour(i), 1, hour(i + 1), 50.0 + i, 50.0, 1) for i in range(101)]
    rows += [("b", hour(0), 1, hour(1), 7.0, 7.0, 1), ("b", hour(199), 1, hour(200), 900.0, 0.0, 1)]   # the last came too late
    rows += [("a", hour(200), 1, hour(201), 30.0, 20.0, 2), ("b", hour(200), 1, hour(201), 0.0, 20.0, 2)]
    scored = spark.createDataFrame(rows, "station_id string, prediction_created_at timestamp, horizon_hours int, target_at timestamp, "
                                         "target_no2_ug_m3 double, predicted_no2_ug_m3 double, fold int")
    found = {r.station_id: r for r in bt.prediction_intervals(scored, folds).collect()}
    assert (found["a"].lower, found["a"].upper, found["a"].covered) == (25.0, 115.0, True)
    # All 102 errors in order: 0, 0, 1, ..., 100; their places 5.05 and 95.95 give 4.05 and 94.95.
    assert (found["b"].lower, found["b"].upper) == pytest.approx((24.05, 114.95)) and not found["b"].covered
    nothing = bt.prediction_intervals(scored.where("fold = 2"), folds).collect()
    assert [(r.lower, r.covered) for r in nothing] == [(None, None)] * 2


def test_pending_forecasts_mature(spark):
    panel = "station_id string, prediction_created_at timestamp, no2_ug_m3 double"
    issued = spark.createDataFrame([("a", hour(0), hour(n), n, "v", 5.0) for n in (1, 2, 3)],
                                   "station_id string, prediction_created_at timestamp, target_at timestamp, horizon_hours int, "
                                   "model_version string, predicted double")
    first = [("a", hour(0), 1.0), ("a", hour(1), 7.0), ("b", hour(2), 1.0)]

    def state(rows):
        scored = bt.score_issued(issued, spark.createDataFrame(rows, panel))
        return [(r.status, r.absolute_error) for r in scored.orderBy("horizon_hours").collect()]

    assert state(first) == [("matured", 2.0), ("missing", None), ("pending", None)]
    assert state([*first, ("a", hour(3), 4.5)]) == [("matured", 2.0), ("missing", None), ("matured", 0.5)]


def test_backtest_returns_the_last_fold(spark):
    found = models.backtest_gbt(spark, DATA, 24, 3)
    assert found.columns == models.PREDICTION_COLUMNS
    assert [r.fold for r in found.select("fold").distinct().collect()] == [3]
    assert found.where("predicted_no2_ug_m3 IS NULL OR isnan(predicted_no2_ug_m3)").count() == 0


def test_holdout_models_beat_a_constant(spark):
    rows = {r.model: r for r in models.holdout_comparison(spark, DATA).collect()}
    assert set(rows) == {"weekday_mean", *models.HOLDOUT_SETTINGS}
    assert all(r.rmse == pytest.approx(r.mse ** 0.5) and r.mae <= r.rmse for r in rows.values())
    assert min(rows[m].mae for m in models.HOLDOUT_SETTINGS) < rows["weekday_mean"].mae


def test_all_fits_of_a_training_run_start_together():
    started = threading.Barrier(12, timeout=5)      # breaks unless twelve wait at once
    assert sorted(models.in_parallel([started.wait] * 12)) == list(range(12))
