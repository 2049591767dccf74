"""Forecasting jobs: panel, features, folds, seasonal baselines and report tables.

The feature table feeds folds, assignment, scales and metrics, so it is saved once under the
checkpoint folder, and every later step reads the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import autoregression as ar
from panelcast.operators import backtest as bt
from panelcast.operators import explore as ex
from panelcast.operators import features as ft
from panelcast.operators import panel as pn
from panelcast.operators import report as rp
from panelcast.functions.times import day_name
from panelcast.plans import inputs
from panelcast.session import cut_lineage, save_wide
from panelcast.sources import tables


def _unsaved_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.hourly_panel(inputs.readings(spark, data_dir), inputs.stations(spark, data_dir), check_empty=False)


def _require_rows(panel: DataFrame) -> None:
    if panel.isEmpty():
        raise ValueError("hourly panel: no complete reading to build a panel from")


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly panel, materialized; fails when no reading remains."""
    panel = save_wide(_unsaved_panel(spark, data_dir))
    _require_rows(panel)
    return panel


def build_features(spark: SparkSession, data_dir: str, horizons=ft.HORIZONS,
                   include_target: bool = True) -> DataFrame:
    """Feature rows for the given horizons, materialized for reuse; fails when no reading remains.

    The panel has no other reader here, so it goes on to the features without being saved.
    """
    panel = _unsaved_panel(spark, data_dir)
    features = ft.feature_frame(panel, tuple(horizons), include_target, save=save_wide)
    if features.isEmpty():
        _require_rows(panel)
    return features


def build_folds(features: DataFrame, n_splits: int = bt.N_SPLITS,
                validation_hours: int = bt.VALIDATION_HOURS,
                min_training_hours: int = bt.MIN_TRAINING_HOURS,
                max_training_hours: int = bt.MAX_TRAINING_HOURS,
                horizons: tuple[int, ...] = ft.HORIZONS) -> tuple[DataFrame, DataFrame]:
    """Fold boundaries with counts, checked, and the fold assignment of feature rows.

    Fails when any of ``horizons`` has too few origins for the folds, or none at all.
    """
    bounds = cut_lineage(bt.fold_boundaries(features, n_splits, validation_hours))
    counts = {r.horizon_hours: r for r in bounds.collect()}
    missing = [h for h in horizons if h not in counts]
    if missing:
        n = {r.horizon_hours: r.n for r in features.groupBy("horizon_hours")
             .agg(F.countDistinct("prediction_created_at").alias("n")).collect()}
        raise ValueError("too few distinct origins for the folds: "
                         + ", ".join(f"horizon {h}: {n.get(h, 0)}" for h in missing))
    assigned = bt.assign_folds(features, bounds, max_training_hours)
    summary = cut_lineage(bt.fold_summary(assigned, bounds).join(
        bounds.select("horizon_hours", "fold", "n_origins"), ["horizon_hours", "fold"]))
    bt.validate_folds(summary.collect(), n_splits, validation_hours, min_training_hours)
    return summary.drop("n_origins"), assigned


def hourly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free hourly grid per station with averaged repeats and station attributes."""
    return build_panel(spark, data_dir)


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leakage-safe features with target and seasonal baselines for horizons 1, 24, 72."""
    return build_features(spark, data_dir)


def rolling_origin_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold boundaries and row counts per horizon."""
    folds, _ = build_folds(build_features(spark, data_dir))
    return folds


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row with each fold it trains or validates."""
    _, assigned = build_folds(build_features(spark, data_dir))
    return assigned.select("station_id", "prediction_created_at", "horizon_hours", "fold", "role")


def mase_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly-baseline error scale per fold and station on training rows."""
    _, assigned = build_folds(build_features(spark, data_dir))
    return bt.mase_scales(assigned)


def seasonal_naive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest metrics of both seasonal baselines, materialized."""
    _, assigned = build_folds(build_features(spark, data_dir))
    return cut_lineage(bt.backtest_baselines(assigned))


def backtest_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and weekly seasonal naive forecasts scored on every fold and horizon."""
    return seasonal_naive_metrics(spark, data_dir)


def forecast_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline error on the validation folds by horizon and local hour of the target."""
    _, assigned = build_folds(build_features(spark, data_dir))
    return bt.error_by_target_hour(assigned)


def station_naive_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How wrong 'same hour yesterday' is for each station, over all origins."""
    return bt.station_naive_error(ft.feature_frame(_unsaved_panel(spark, data_dir), (24,)))


def latest_fresh_origins(spark: SparkSession, data_dir: str,
                         max_staleness_hours: int = 336) -> DataFrame:
    """Each station's latest complete origin per horizon, if not stale."""
    feats = build_features(spark, data_dir, include_target=False)
    return bt.latest_fresh_origins(feats, max_staleness_hours)


def station_forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold-averaged baseline MAE per station and horizon, the better model and its rank."""
    return bt.station_scorecard(seasonal_naive_metrics(spark, data_dir))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold means of overall metrics per horizon and model."""
    return rp.model_summary(seasonal_naive_metrics(spark, data_dir))


def mae_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary MAE pivoted by model."""
    return rp.mae_by_horizon(rp.model_summary(seasonal_naive_metrics(spark, data_dir)))


def improvement_over_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent MAE improvement of each model over the better baseline."""
    return rp.improvement_over_naive(rp.model_summary(seasonal_naive_metrics(spark, data_dir)))


def station_mae_ranking(spark: SparkSession, data_dir: str, model: str = "seasonal_naive_24h",
                        horizon: int = 24) -> DataFrame:
    """Stations ranked by fold-mean MAE for one model and horizon."""
    return rp.station_mae_ranking(seasonal_naive_metrics(spark, data_dir), model, horizon)


def median_error_station(spark: SparkSession, data_dir: str, model: str = "seasonal_naive_24h",
                         horizon: int = 24) -> DataFrame:
    """The example station: MAE closest to the median over stations."""
    return rp.median_error_station(station_mae_ranking(spark, data_dir, model, horizon))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the data behind the report."""
    metrics = seasonal_naive_metrics(spark, data_dir)
    example = rp.median_error_station(rp.station_mae_ranking(metrics))
    return rp.dataset_summary(inputs.readings(spark, data_dir), inputs.stations(spark, data_dir),
                              metrics, example)


def city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """City hourly mean with temperature, hour and weekday name of each local hour."""
    city = ex.city_hourly_mean(inputs.readings(spark, data_dir),
                               tables.city_temperatures(spark, data_dir))
    return city.select("local_hour", "no2_mean", "temp",
                       F.hour("local_hour").alias("hour"),
                       day_name(F.col("local_hour")).alias("day_name"))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """City hourly series split 70/20/10 by position in time."""
    return bt.chronological_split(city_series(spark, data_dir))


def weekday_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weekday means applied to validation hours, with MAE and MSE."""
    return bt.weekday_mean_baseline(chronological_split(spark, data_dir))


def autoregressive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's last three days forecast from its own earlier hours, beside what was measured."""
    return ar.autoregressive_forecast(build_panel(spark, data_dir))
