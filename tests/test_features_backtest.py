"""Ramp features, folds, metrics and freshness on small built series."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fixtures import ramp_panel
from panelcast.operators import backtest as bt
from panelcast.operators import features as ft
from panelcast.operators import panel as pn
from panelcast.session import save_wide


def test_ramp_h24_uses_only_the_past(spark):
    rows = ft.feature_frame(ramp_panel(spark, 500), (24,)).orderBy("prediction_created_at").collect()
    assert len(rows) == 308
    first = rows[0]
    assert first.no2_ug_m3 == 168.0
    assert first.no2_lag_1h == 167.0 and first.no2_lag_168h == 0.0
    assert first.no2_roll_mean_3h == 166.0 and first.no2_roll_std_3h == pytest.approx(1.0)
    assert first.target_no2_ug_m3 == 192.0
    assert first.baseline_24h == 168.0 and first.baseline_168h == 24.0
    assert first.target_at == first.prediction_created_at + timedelta(hours=24)


def test_ramp_without_target_keeps_last_hour(spark):
    df = ft.feature_frame(ramp_panel(spark, 300), (72,), include_target=False)
    assert "target_no2_ug_m3" not in df.columns
    assert df.count() == 132


def test_one_missing_hour_removes_following_windows(spark):
    df = ft.feature_frame(ramp_panel(spark, 500, missing=(250,)), (24,))
    assert df.count() == 138


def test_seasonal_offsets():
    assert [ft.seasonal_offset(h, 24) for h in (1, 24, 72)] == [23, 0, 0]
    assert [ft.seasonal_offset(h, 168) for h in (1, 24, 72)] == [167, 144, 96]


def test_panel_fills_gaps_and_marks_unknown_station(spark):
    readings = spark.createDataFrame(
        [("S9", datetime(2024, 1, 1, h), float(h)) for h in range(10) if h != 4]
        + [("S9", datetime(2024, 1, 1, 2), 4.0)],
        "station_id string, observed_at timestamp, no2_ug_m3 double")
    stations = spark.createDataFrame([], "station_id string, station_type string, altitude_m double, "
                                         "longitude double, latitude double")
    rows = {r.prediction_created_at.hour: r for r in pn.hourly_panel(readings, stations).collect()}
    assert len(rows) == 10 and rows[4].no2_ug_m3 is None
    assert rows[2].no2_ug_m3 == 3.0 and rows[0].station_type == "unknown"


def _grid_by_brute_force(rows):
    """Spine of hours from each station's first reading, joined back to averaged readings."""
    sums = {}
    for sid, t, v in rows:
        if sid is not None and t is not None and v is not None:
            acc = sums.setdefault((sid, t), [0.0, 0])
            acc[0] += v
            acc[1] += 1
    out = set()
    for sid in {k[0] for k in sums}:
        times = sorted(t for s, t in sums if s == sid)
        t = times[0]
        while t <= times[-1]:
            acc = sums.get((sid, t))
            out.add((sid, t, acc[0] / acc[1] if acc else None))
            t += timedelta(hours=1)
    return out


def test_panel_gap_fill_matches_spine_and_join(spark):
    t0 = datetime(2024, 3, 30, 22, 0)
    h = timedelta(hours=1)
    rows = [
        ("A", t0, 10.0), ("A", t0, 20.0), ("A", t0 + 3 * h, 5.0),
        ("A", t0 + 3 * h + timedelta(minutes=30), 7.0),  # off the grid: marks the span only
        ("A", t0 + 6 * h + timedelta(minutes=10), 8.0),  # last reading, off the grid
        ("B", t0 + 2 * h, 1.0),                           # a single reading
        ("C", t0, None), ("C", t0 + h, 2.0), ("C", t0 + 4 * h, 3.0),
        (None, t0, 4.0), ("D", None, 4.0),
    ]
    readings = spark.createDataFrame(rows, "station_id string, observed_at timestamp, "
                                           "no2_ug_m3 double")
    got = {(r.station_id, r.prediction_created_at, r.no2_ug_m3)
           for r in pn.fill_hour_gaps(pn.collapse_duplicates(readings)).collect()}
    assert got == _grid_by_brute_force(rows)
    assert ("A", t0 + 6 * h, None) in got and len([g for g in got if g[0] == "A"]) == 7


def _fold_features(spark):
    start = datetime(2024, 1, 1)
    rows = [("S1", start + timedelta(hours=i), start + timedelta(hours=i + 72), 72, 1.0, 1.0)
            for i in range(1000)]
    return spark.createDataFrame(rows, "station_id string, prediction_created_at timestamp, "
                                       "target_at timestamp, horizon_hours int, "
                                       "target_no2_ug_m3 double, baseline_168h double")


def test_rolling_origin_folds_fixture(spark):
    feats = _fold_features(spark)
    bounds = bt.fold_boundaries(feats, n_splits=2, validation_hours=100)
    assigned = bt.assign_folds(feats, bounds)
    summary = {r.fold: r for r in bt.fold_summary(assigned, bounds).collect()}
    assert summary[1].validation_start == datetime(2024, 2, 3, 8)
    assert summary[1].validation_end == datetime(2024, 2, 7, 12)
    assert (summary[1].train_rows, summary[1].validation_rows) == (728, 100)
    assert summary[2].validation_start == datetime(2024, 2, 7, 12)
    assert summary[2].validation_end == datetime(2024, 2, 11, 16)
    assert (summary[2].train_rows, summary[2].validation_rows) == (828, 100)
    leaks = assigned.where("role = 'train' AND target_at >= validation_start").count()
    assert leaks == 0


def test_metrics_fixture(spark):
    preds = spark.createDataFrame(
        [("S1", datetime(2024, 1, 1, i), 24, 1, "m", a, p)
         for i, (a, p) in enumerate([(0.0, 0.0), (10.0, 12.0), (20.0, 18.0)])],
        "station_id string, prediction_created_at timestamp, horizon_hours int, fold int, "
        "model string, actual double, predicted double")
    scales = spark.createDataFrame([(24, 1, "S1", 3, 4.0)],
                                   "horizon_hours int, fold int, station_id string, rows long, scale double")
    rows = {r.scope: r for r in bt.evaluate(preds, scales).collect()}
    for r in rows.values():
        assert r.mae == pytest.approx(4 / 3)
        assert r.mase == pytest.approx(1 / 3)
        assert r.rmse == pytest.approx(1.632993, rel=1e-6)
        assert r.smape == pytest.approx(9.569378, rel=1e-6)
    assert rows["overall"].station_id is None and rows["station"].rows == 3


def test_zero_scale_gives_null_mase(spark):
    preds = spark.createDataFrame([("S1", datetime(2024, 1, 1), 24, 1, "m", 1.0, 2.0)],
                                  "station_id string, prediction_created_at timestamp, "
                                  "horizon_hours int, fold int, model string, actual double, "
                                  "predicted double")
    scales = spark.createDataFrame([(24, 1, "S1", 3, 0.0)],
                                   "horizon_hours int, fold int, station_id string, rows long, scale double")
    assert all(r.mase is None for r in bt.evaluate(preds, scales).collect())


def test_freshness_fixture(spark):
    feats = spark.createDataFrame(
        [("A", datetime(2025, 12, 31, 21), 24), ("A", datetime(2025, 12, 31, 22), 24),
         ("B", datetime(2025, 9, 1, 0), 24)],
        "station_id string, prediction_created_at timestamp, horizon_hours int")
    rows = bt.latest_fresh_origins(feats, 48).collect()
    assert [(r.station_id, r.prediction_created_at) for r in rows] == [("A", datetime(2025, 12, 31, 22))]


@settings(max_examples=4, deadline=None)
@given(cut=st.integers(min_value=200, max_value=380), bump=st.floats(min_value=1, max_value=50))
def test_future_values_do_not_change_past_features(spark, cut, bump):
    base = ramp_panel(spark, 400)
    changed = base.selectExpr(
        "station_id", "prediction_created_at",
        f"CASE WHEN prediction_created_at > timestamp'2024-01-01' + INTERVAL {cut} HOURS "
        f"THEN no2_ug_m3 + {bump} ELSE no2_ug_m3 END AS no2_ug_m3",
        "station_type", "altitude_m", "station_longitude", "station_latitude")
    limit = datetime(2024, 1, 1) + timedelta(hours=cut)
    cols = [c for c in ft.FEATURE_COLUMNS if c not in ("target_no2_ug_m3",)]

    def past(df):
        return sorted(tuple(r) for r in ft.feature_frame(df, (1,), include_target=False)
                      .where(f"prediction_created_at <= timestamp'{limit}'").select(*cols).collect())

    assert past(base) == past(changed)


def test_saved_features_are_read_by_column(spark):
    saved = save_wide(ft.feature_frame(ramp_panel(spark, 400), (24,)))
    assert saved.inputFiles() and saved.count() == 208
    plan = saved.select("station_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<station_id:string>" in plan


def test_features_need_no_window(spark):
    plan = ft.feature_frame(ramp_panel(spark, 10), (24,))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan     # one pass over the hours of a station serves all shifts


def test_an_origin_is_saved_once_for_all_horizons(spark):
    saved = []

    def save(origins):
        saved.append(save_wide(origins))
        return saved[-1]

    rows = ft.feature_frame(ramp_panel(spark, 400, missing=(390,)), (1, 24, 72), save=save)
    # An origin needs the 168 hours before it, those of its baselines and the target, but not its own.
    assert saved[0].count() == 222
    assert {r[0]: r[1] for r in rows.groupBy("horizon_hours").count().collect()} == {1: 222, 24: 207, 72: 159}
