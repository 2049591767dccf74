"""Autoregressive forecasts of made-up series with known rules."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from panelcast.operators.autoregression import autoregressive_forecast, continue_series, fit_weights

WEIGHTS = np.array([2.0, 0.5, 0.3, 0.1])
START = datetime(2024, 1, 1)


def series(hours: int, noise: float = 0.0) -> np.ndarray:
    """A series that follows WEIGHTS after a random first week."""
    rng = np.random.default_rng(5)
    values = list(rng.uniform(0, 60, 168))
    for i in range(168, hours):
        values.append(WEIGHTS @ [1, values[i - 1], values[i - 24], values[i - 168]] + noise * rng.normal())
    return np.array(values)


def panel(spark, stations: dict[str, np.ndarray]):
    rows = [(name, START + timedelta(hours=i), None if np.isnan(v) else float(v))
            for name, values in stations.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station_id string, prediction_created_at timestamp, no2_ug_m3 double")


def test_weights_equal_the_normal_equations():
    values = series(900, noise=3.0)
    values[[200, 500]] = np.nan
    rows = [(1, values[i - 1], values[i - 24], values[i - 168], values[i]) for i in range(168, 900)]
    rows = np.array([r for r in rows if not np.isnan(r).any()])
    x, y = rows[:, :4], rows[:, 4]
    assert fit_weights(values) == pytest.approx(np.linalg.inv(x.T @ x) @ x.T @ y)


def test_forecasts_build_on_forecasts_and_gaps_count_as_the_mean():
    past = np.array([4.0, np.nan, 8.0])
    assert continue_series(past, np.array([1.0, 1.0, 2.0]), 3, lags=(1, 2)).tolist() == [21.0, 38.0, 81.0]


def test_a_rule_without_noise_is_continued_exactly(spark):
    values = series(700)
    seen = values.copy()
    seen[690] = np.nan
    rows = autoregressive_forecast(panel(spark, {"a": seen})).orderBy("step").collect()
    assert [r["step"] for r in rows] == list(range(1, 73))
    assert [r["target_at"] for r in rows] == [START + timedelta(hours=628 + i) for i in range(72)]
    assert [r["predicted"] for r in rows] == pytest.approx(list(values[628:]), rel=1e-6)
    assert [r["actual"] for r in rows] == [None if i == 690 else values[i] for i in range(628, 700)]


def test_stations_that_settle_no_model_are_left_out(spark):
    noisy = series(168 + 168 + 72, noise=1.0)
    stations = {"enough": noisy, "one hour short": noisy[:-1], "constant": np.full(900, 7.0), "brief": np.ones(5)}
    found = autoregressive_forecast(panel(spark, stations)).groupBy("station_id").count().collect()
    assert [tuple(r) for r in found] == [("enough", 72)]
