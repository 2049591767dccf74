"""Classical autoregressive forecasts: one linear model per station on its own past values.

A station's series holds one value per hour of its span, so it fits a task however many
analysers fed it.  Spark spreads the stations; numpy solves each small system.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

LAGS = (1, 24, 168)
HOURS_AHEAD = 72
MIN_HOURS = 168


def fit_weights(past: np.ndarray, lags: tuple[int, ...] = LAGS, min_hours: int = MIN_HOURS) -> np.ndarray | None:
    """Intercept and lag weights by least squares over the hours with all values.

    None with fewer than ``min_hours`` such hours, or where more than one solution fits best.
    """
    at = np.arange(max(lags), len(past))
    terms = np.column_stack([np.ones(len(at)), *[past[at - lag] for lag in lags]])
    known = ~np.isnan(terms).any(axis=1) & ~np.isnan(past[at])
    if known.sum() < min_hours:
        return None
    weights, _, rank, _ = np.linalg.lstsq(terms[known], past[at][known], rcond=None)
    return weights if rank == terms.shape[1] else None


def continue_series(past: np.ndarray, weights: np.ndarray, hours: int, lags: tuple[int, ...] = LAGS) -> np.ndarray:
    """The next ``hours`` values, each built on the forecasts before it; gaps count as the mean."""
    series = np.concatenate([np.where(np.isnan(past), np.nanmean(past), past), np.empty(hours)])
    for i in range(len(past), len(series)):
        series[i] = weights[0] + weights[1:] @ series[i - np.array(lags)]
    return series[len(past):]


def autoregressive_forecast(panel: DataFrame, hours: int = HOURS_AHEAD) -> DataFrame:
    """Forecast the last ``hours`` of each station in a gap-free panel from all hours before them.

    ``actual`` is null where nothing was measured.  Stations whose past does not settle the
    model are left out.
    """
    def forecast(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        station = pd.concat(parts).sort_values("target_at")
        values = station["actual"].to_numpy(np.float64)
        past = values[:max(len(values) - hours, 0)]
        weights = fit_weights(past)
        if weights is not None:
            yield station[len(past):].assign(step=np.arange(1, hours + 1, dtype=np.int32),
                                             predicted=continue_series(past, weights, hours))

    series = panel.selectExpr("station_id", "prediction_created_at AS target_at", "no2_ug_m3 AS actual")
    return series.groupBy("station_id").applyInPandas(
        forecast, "station_id string, target_at timestamp, step int, predicted double, actual double")
