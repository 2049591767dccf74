"""Leakage-safe direct-forecast features over the hourly panel.

A station's hours come together in one group, sorted by time, and every lag, lead and rolling
statistic is a shifted copy of its values.  A group holds at most one row per hour of the time
span and leaves one row per origin, which holds the targets and baselines of all horizons side
by side.  Rolling statistics exclude the current hour and need all of their hours, and calendar
features describe the origin, never the target.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.times import LOCAL_ZONE, calendar_features

LAGS = (1, 2, 3, 24, 48, 72, 168)
ROLLING = (3, 24, 168)
HORIZONS = (1, 24, 72)
SEASONAL_PERIODS = (24, 168)

CALENDAR_COLUMNS = ["hour_sin", "hour_cos", "day_of_week_sin", "day_of_week_cos",
                    "day_of_year_sin", "day_of_year_cos"]
LAG_COLUMNS = [f"no2_lag_{k}h" for k in LAGS]
MEAN_COLUMNS = [f"no2_roll_mean_{n}h" for n in ROLLING]
STD_COLUMNS = [f"no2_roll_std_{n}h" for n in ROLLING]
STATION_NUMERIC = ["altitude_m", "station_longitude", "station_latitude"]
NUMERIC_FEATURES = (STATION_NUMERIC + CALENDAR_COLUMNS + LAG_COLUMNS + MEAN_COLUMNS
                    + STD_COLUMNS + ["is_weekend"])
CATEGORICAL_FEATURES = ["station_id", "station_type"]
BASELINE_COLUMNS = [f"baseline_{p}h" for p in SEASONAL_PERIODS]

FEATURE_COLUMNS = (
    ["station_id", "prediction_created_at", "no2_ug_m3", "station_type", "altitude_m",
     "station_longitude", "station_latitude", "horizon_hours"]
    + CALENDAR_COLUMNS + LAG_COLUMNS + MEAN_COLUMNS + STD_COLUMNS
    + ["is_weekend", "target_at", "target_no2_ug_m3"] + BASELINE_COLUMNS)


def seasonal_offset(h: int, period: int) -> int:
    """Rows back from the origin to the latest value in the target's phase."""
    if h <= 0:
        raise ValueError("horizon must be positive")
    return math.ceil(h / period) * period - h


def _combined(parts: list[tuple], size: int) -> tuple:
    """Mean and squared deviations of equal blocks of ``size`` values taken together.

    Means are compared with the first one, so equal values deviate by exactly zero.
    """
    first = parts[0][0]
    shifts = [mean - first for mean, _ in parts]
    shift = sum(shifts[1:], shifts[0]) / len(parts)
    between = sum(((s - shift) * (s - shift) for s in shifts[1:]), (shifts[0] - shift) * (shifts[0] - shift))
    within = sum((squares for _, squares in parts[1:]), parts[0][1])
    return first + shift, within + between * size


def with_rolling_statistics(panel: DataFrame, w: Window) -> DataFrame:
    """Add mean and sample deviation of the n values before each row, NULL unless all exist.

    Each length is put together from shifted blocks of the one before: 3 single values, then
    8 blocks of 3, then 7 of 24.  All steps share one sort of the station's rows.
    """
    size, mean, squares = 1, None, None
    for n in ROLLING:
        shifts = range(0, n, size)
        if size == 1:
            parts = [(F.lag("no2_ug_m3", k + 1).over(w), F.lit(0.0)) for k in shifts]
        else:
            parts = [(F.lag(mean, k).over(w), F.lag(squares, k).over(w)) for k in shifts]
        lagged = panel.select("*", F.array(*[F.struct(m.alias("m"), s.alias("s")) for m, s in parts]).alias("_parts"))
        total, spread = _combined([(F.col("_parts")[i]["m"], F.col("_parts")[i]["s"])
                                   for i in range(len(parts))], size)
        mean, squares = f"no2_roll_mean_{n}h", f"_squares_{n}h"
        panel = (lagged.withColumns({mean: total, squares: spread}).drop("_parts")
                 .withColumn(f"no2_roll_std_{n}h", F.sqrt(F.col(squares) / (n - 1))))
        size = n
    return panel


def _earlier(values: np.ndarray, hours: int) -> np.ndarray:
    """The value ``hours`` rows before each row (after it, if negative); NaN or false beyond the ends."""
    moved = np.full(len(values), np.nan if values.dtype.kind == "f" else False, values.dtype)
    if abs(hours) < len(values):
        moved[max(hours, 0):len(values) + min(hours, 0)] = values[max(-hours, 0):len(values) - max(hours, 0)]
    return moved


def _rolling(values: np.ndarray) -> dict[str, np.ndarray]:
    """The statistics of :func:`with_rolling_statistics` for the sorted values of one station."""
    found, size, blocks = {}, 1, (_earlier(values, 1), np.zeros(len(values)))
    for n in ROLLING:
        mean, squares = _combined([tuple(_earlier(b, k) for b in blocks) for k in range(0, n, size)], size)
        found |= {f"no2_roll_mean_{n}h": mean, f"no2_roll_std_{n}h": np.sqrt(squares / (n - 1))}
        size, blocks = n, (mean, squares)
    return found


def _horizon_shifts(horizon: int, include_target: bool) -> dict[str, int]:
    """Columns that depend on the horizon, and how many hours before the origin they lie."""
    shifts = {f"baseline_{p}h": seasonal_offset(horizon, p) for p in SEASONAL_PERIODS}
    return shifts | ({"target_no2_ug_m3": -horizon} if include_target else {})


def _at(column: str, horizon: int) -> str:
    """Name of a column of one horizon where all horizons stand side by side."""
    return f"{column}_at_{horizon}h"


def _station_features(horizons: tuple[int, ...], include_target: bool) -> Callable[[pa.Table], pa.Table]:
    """Origins of one station that are complete for some horizon, without the calendar."""
    def features(hours: pa.Table) -> pa.Table:
        hours = hours.sort_by("prediction_created_at")
        values = hours["no2_ug_m3"].to_numpy()
        known = hours["no2_ug_m3"].is_valid().to_numpy()
        gaps = np.concatenate([[0], np.cumsum(~known)])
        whole = np.zeros(len(known), bool)      # all hours that lags and statistics look at are known
        longest = max(*LAGS, *ROLLING)
        whole[longest:] = gaps[longest:-1] == gaps[:-longest - 1]
        shifts = {h: _horizon_shifts(h, include_target) for h in horizons}
        complete = {h: np.logical_and.reduce([whole, *(_earlier(known, k) for k in shifts[h].values())]) for h in horizons}
        rows = np.flatnonzero(np.logical_or.reduce(list(complete.values())))
        found = hours.take(pa.array(rows))
        for name, column in ({f"no2_lag_{k}h": _earlier(values, k) for k in LAGS} | _rolling(values)).items():
            found = found.append_column(name, pa.array(column[rows]))
        for h in horizons:
            for name, k in shifts[h].items():
                found = found.append_column(_at(name, h), pa.array(_earlier(values, k)[rows], mask=~complete[h][rows]))
        return found

    return features


def feature_frame(panel: DataFrame, horizons: tuple[int, ...] = HORIZONS,
                  include_target: bool = True, zone: str = LOCAL_ZONE,
                  save: Callable[[DataFrame], DataFrame] = lambda origins: origins) -> DataFrame:
    """Features for every station, origin hour and horizon; incomplete rows dropped.

    With ``include_target`` the target must exist; without it (prediction time) the
    target columns are omitted and rows need no future value.  ``save`` stores the origins,
    from which each horizon is then read; pass one for several horizons, or each computes them anew.
    """
    if any(h <= 0 for h in horizons):
        raise ValueError("horizons must be positive")
    # Stations without coordinates or altitude can never yield a complete row.
    usable = panel.select("station_id", "prediction_created_at", F.col("no2_ug_m3").cast("double"),
                          "station_type", *STATION_NUMERIC).dropna(subset=STATION_NUMERIC)
    made = LAG_COLUMNS + MEAN_COLUMNS + STD_COLUMNS + [
        _at(name, h) for h in horizons for name in _horizon_shifts(h, include_target)]
    schema = T.StructType([*usable.schema, *(T.StructField(c, T.DoubleType()) for c in made)])
    origins = save(usable.groupBy("station_id").applyInArrow(_station_features(tuple(horizons), include_target), schema))
    origin = F.col("prediction_created_at")

    def at(h: int) -> DataFrame:
        own = {name: _at(name, h) for name in _horizon_shifts(h, include_target)}
        return origins.where(F.col(own["baseline_24h"]).isNotNull()).select(
            *usable.columns, *LAG_COLUMNS, *MEAN_COLUMNS, *STD_COLUMNS, F.lit(h).alias("horizon_hours"),
            *calendar_features(origin, zone), (origin + F.make_dt_interval(hours=F.lit(h))).alias("target_at"),
            *[F.col(column).alias(name) for name, column in own.items()]).select(
                *[c for c in FEATURE_COLUMNS if include_target or c != "target_no2_ug_m3"])

    return reduce(DataFrame.unionByName, map(at, horizons))
