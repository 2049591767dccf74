"""Model jobs: encoding, boosted-tree backtests, training with a registry, prediction.

Fits of different folds and horizons are independent Spark jobs; they are submitted from
a small thread pool so the cluster schedules them side by side instead of one after the
other.  Models are saved under a models folder with a registry table and a pointer to the
newest version, both written as versioned snapshots (see :mod:`panelcast.sources.writers`).
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import backtest as bt
from panelcast.operators import features as ft
from panelcast.operators import models as md
from panelcast.operators import report as rp
from panelcast.operators.boosting import BoostedTrees, Settings
from panelcast.plans import forecast as fc
from panelcast.plans import inputs
from panelcast.schemas import METRICS_SCHEMA
from panelcast.session import cut_lineage, new_work_dir
from panelcast.sources import writers

DEFAULT_VERSION = "gbt-v1"
DEFAULT_GENERATED_AT = datetime(2025, 1, 6, 0, 0, tzinfo=timezone.utc)
FIT_THREADS = 12     # three folds and a final model for each of three horizons

PREDICTION_COLUMNS = ["station_id", "prediction_created_at", "horizon_hours", "target_at",
                      "target_no2_ug_m3", "baseline_24h", "baseline_168h", "predicted_no2_ug_m3",
                      "fold", "model_version"]
REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()), T.StructField("horizon_hours", T.IntegerType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("training_start", T.TimestampType()), T.StructField("training_end", T.TimestampType()),
    T.StructField("training_rows", T.LongType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("registered_at", T.TimestampType())])


def in_parallel(tasks):
    """Run independent fit callables concurrently; results keep the input order."""
    with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
        return list(pool.map(lambda t: t(), tasks))


def _train_rows(assigned: DataFrame, fold: int) -> DataFrame:
    return assigned.where((F.col("fold") == fold) & (F.col("role") == "train"))


def _validation_rows(assigned: DataFrame, fold: int) -> DataFrame:
    return assigned.where((F.col("fold") == fold) & (F.col("role") == "validation"))


def new_version() -> str:
    """A model version of its own for every training run, sortable by time."""
    return f"gbt-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


def fold_backtest(features: DataFrame, horizons: tuple[int, ...],
                  n_estimators: int = Settings.trees,
                  model_version: str = DEFAULT_VERSION, refit: bool = True, **fold_settings):
    """Per horizon, fit one model per fold on its training rows only, score its validation
    rows, and with ``refit`` fit a final model on all rows.

    Returns (final model by horizon, scored validation rows of all folds, fold summary,
    assignment).  ``fold_settings`` go to :func:`panelcast.plans.forecast.build_folds`.
    """
    folds, assigned = fc.build_folds(features, horizons=horizons, **fold_settings)
    assigned = cut_lineage(assigned)
    parts = [(h, f) for h in horizons for f in sorted({r.fold for r in folds.select("fold").collect()})]
    at = F.col("horizon_hours")
    tasks = [lambda h=h, f=f: md.fit_forecaster(_train_rows(assigned, f).where(at == h), n_estimators)
             for h, f in parts]
    if refit:
        tasks += [lambda h=h: md.fit_forecaster(features.where(at == h), n_estimators) for h in horizons]
    fitted = in_parallel(tasks)
    scored = reduce(DataFrame.unionByName, [
        md.score(model, _validation_rows(assigned, f).where(at == h)) for (h, f), model in zip(parts, fitted)])
    scored = cut_lineage(scored.withColumn("model_version", F.lit(model_version)))
    return dict(zip(horizons, fitted[len(parts):])), scored, folds, assigned


def backtest_gbt(spark: SparkSession, data_dir: str, horizon: int = 24,
                 n_estimators: int = Settings.trees,
                 model_version: str = DEFAULT_VERSION, models_dir: str | None = None) -> DataFrame:
    """Rolling-origin backtest of the forecaster; returns the last fold's predictions.

    The final model, refitted on all rows, is saved under ``models_dir``.
    """
    features = fc.build_features(spark, data_dir, (horizon,))
    final, scored, folds, _ = fold_backtest(features, (horizon,), n_estimators, model_version)
    models_dir = models_dir or new_work_dir(spark, "models")
    final[horizon].save(spark, os.path.join(models_dir, f"h{horizon}", model_version))
    last = folds.agg(F.max("fold")).first()[0]
    return scored.where(F.col("fold") == last).select(*PREDICTION_COLUMNS)


def _registry_row(features: DataFrame, version: str, horizon: int, path: str) -> DataFrame:
    span = features.agg(F.min("prediction_created_at").alias("lo"),
                        F.max("prediction_created_at").alias("hi"),
                        F.count(F.lit(1)).alias("n"))
    return span.select(
        F.lit(version).alias("model_version"), F.lit(horizon).alias("horizon_hours"),
        F.lit(path).alias("model_path"), F.col("lo").alias("training_start"),
        F.col("hi").alias("training_end"), F.col("n").cast("long").alias("training_rows"),
        F.array(*[F.lit(c) for c in ft.NUMERIC_FEATURES + ft.CATEGORICAL_FEATURES])
        .alias("features"),
        F.current_timestamp().alias("registered_at"))


def register(spark: SparkSession, models_dir: str, features: DataFrame,
              models: dict[int, BoostedTrees], version: str) -> None:
    """Save the models of one run and add them to the registry; earlier versions stay."""
    rows = []
    for h, model in models.items():
        path = os.path.join(models_dir, f"h{h}", version)
        model.save(spark, path)     # fails if the version exists
        rows.append(_registry_row(features.where(F.col("horizon_hours") == h), version, h, path))
    registry = os.path.join(models_dir, "registry")
    writers.upsert_snapshot(reduce(DataFrame.unionByName, rows), registry, ["model_version", "horizon_hours"])


def point_to(spark: SparkSession, models_dir: str, version: str) -> None:
    writers.write_snapshot(spark.createDataFrame([(version,)], "model_version string"),
                           os.path.join(models_dir, "latest"))


def train_forecasters(spark: SparkSession, data_dir: str, horizons=ft.HORIZONS,
                      n_estimators: int = Settings.trees, models_dir: str | None = None,
                      version: str | None = None, **fold_settings) -> DataFrame:
    """Backtest and fit one forecaster per horizon; write models, registry, metrics and
    last-fold predictions, and move the latest-version pointer last.  Returns metrics of
    the boosted model and both baselines.

    Every run gets a version of its own unless ``version`` names a new one.
    ``fold_settings`` are the numbers of splits and of validation and training hours.
    """
    models_dir, version = models_dir or new_work_dir(spark, "models"), version or new_version()
    horizons = tuple(horizons)
    features = fc.build_features(spark, data_dir, horizons)
    final, scored, folds, assigned = fold_backtest(features, horizons, n_estimators, version, **fold_settings)
    metrics = bt.evaluate(md.model_predictions(scored, "gbt"), bt.mase_scales(assigned)).unionByName(
        bt.backtest_baselines(assigned))
    last = folds.agg(F.max("fold")).first()[0]
    register(spark, models_dir, features, final, version)
    metrics = writers.write_snapshot(metrics, os.path.join(models_dir, "metrics"))
    writers.write_snapshot(scored.where(F.col("fold") == last).select(*PREDICTION_COLUMNS),
                           os.path.join(models_dir, "predictions"))
    # The pointer moves last: readers never see a version whose files are incomplete.
    point_to(spark, models_dir, version)
    return metrics


def load_models(spark: SparkSession, models_dir: str,
                version: str | None = None) -> tuple[dict[int, BoostedTrees], str]:
    """The registered models of every horizon, of ``version`` or the newest run."""
    version = version or writers.read_snapshot(spark, os.path.join(models_dir, "latest")).first()[0]
    registry = writers.read_snapshot(spark, os.path.join(models_dir, "registry"))
    rows = registry.where(F.col("model_version") == version).collect()   # one per horizon
    if not rows:
        raise ValueError(f"no registered models of version {version}")
    return {r.horizon_hours: BoostedTrees.load(spark, r.model_path) for r in rows}, version


def fit_final_models(spark: SparkSession, data_dir: str, models_dir: str, horizons=ft.HORIZONS,
                     n_estimators: int = Settings.trees, version: str | None = None) -> None:
    """Fit and register one model per horizon on all feature rows (no backtest)."""
    features, version = fc.build_features(spark, data_dir, tuple(horizons)), version or new_version()
    fitted = in_parallel([lambda h=h: md.fit_forecaster(features.where(F.col("horizon_hours") == h), n_estimators)
                        for h in horizons])
    register(spark, models_dir, features, dict(zip(horizons, fitted)), version)
    point_to(spark, models_dir, version)


def predict_latest(spark: SparkSession, data_dir: str, models_dir: str | None = None,
                   max_staleness_hours: int = 336,
                   generated_at: datetime = DEFAULT_GENERATED_AT,
                   out_dir: str | None = None, version: str | None = None) -> DataFrame:
    """Score each fresh station's latest complete feature row for every horizon.

    Uses the registered models of ``version`` (default: the newest) under ``models_dir``;
    when no folder is given, final models are fitted and registered first.  Forecasts are written as Parquet and CSV,
    ordered by horizon then station.
    """
    if models_dir is None:
        models_dir = new_work_dir(spark, "models")
        fit_final_models(spark, data_dir, models_dir)
    models, version = load_models(spark, models_dir, version)
    feats = fc.build_features(spark, data_dir, tuple(sorted(models)), include_target=False)
    fresh = bt.latest_fresh_origins(feats, max_staleness_hours).select(
        "horizon_hours", "station_id", "prediction_created_at")
    chosen = feats.join(fresh, ["horizon_hours", "station_id", "prediction_created_at"], "left_semi")
    out = None
    for h, model in sorted(models.items()):
        s = md.score(model, chosen.where(F.col("horizon_hours") == h))
        out = s if out is None else out.unionByName(s)
    forecasts = out.select("station_id", "prediction_created_at", "target_at", "horizon_hours",
                           F.lit(version).alias("model_version"), "predicted_no2_ug_m3",
                           F.lit(generated_at).cast("timestamp").alias("generated_at"))
    out_dir = out_dir or new_work_dir(spark, "forecasts")
    ordered = forecasts.orderBy("horizon_hours", "station_id")
    written = writers.write_snapshot(ordered, os.path.join(out_dir, "parquet"))
    writers.export_results(ordered, os.path.join(out_dir, "csv"), "csv")
    return written


def encode_features(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """Model vectors of the last fold: encoding fitted on its training rows only.

    Vectors are sparse: a row has a handful of non-zero slots however many stations there are.
    """
    features = fc.build_features(spark, data_dir, (horizon,))
    folds, assigned = fc.build_folds(features, horizons=(horizon,))
    last = folds.agg(F.max("fold")).first()[0]
    rows = assigned.where(F.col("fold") == last)
    encoded = md.encode_features(rows.where(F.col("role") == "train"), rows)
    return encoded.select("station_id", "prediction_created_at", "horizon_hours", "fold", "role",
                          "features")


def forecast_trace(spark: SparkSession, data_dir: str, station_id: str | None = None,
                   n_estimators: int = Settings.trees) -> DataFrame:
    """Observed, predicted and baseline values of one station's last-fold 24 h forecasts."""
    preds = backtest_gbt(spark, data_dir, 24, n_estimators)
    if station_id is None:
        station = fc.median_error_station(spark, data_dir)
    else:
        station = spark.createDataFrame([(station_id,)], "station_id string")
    return rp.forecast_trace(preds, station)


def report_assets(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  n_estimators: int = Settings.trees) -> DataFrame:
    """Write the report tables and return the model summary.

    Tables: model summary, MAE by horizon, improvement over naive, station ranking of the
    boosted model at 24 h, the example station's trace and the dataset summary.
    """
    out_dir = out_dir or new_work_dir(spark, "report")
    baseline_metrics = fc.seasonal_naive_metrics(spark, data_dir)
    features = fc.build_features(spark, data_dir, (24,))
    _, scored, folds, assigned = fold_backtest(features, (24,), n_estimators)
    gbt_metrics = bt.evaluate(md.model_predictions(scored, "gbt"), bt.mase_scales(assigned))
    metrics = cut_lineage(baseline_metrics.unionByName(gbt_metrics))
    summary = cut_lineage(rp.model_summary(metrics))
    ranking = rp.station_mae_ranking(metrics, "gbt", 24)
    example = rp.median_error_station(ranking)
    last = folds.agg(F.max("fold")).first()[0]
    trace = rp.forecast_trace(scored.where(F.col("fold") == last), example)
    summary_row = rp.dataset_summary(inputs.readings(spark, data_dir),
                                     inputs.stations(spark, data_dir), metrics, example)
    for name, df in (("model_summary", summary), ("mae_by_horizon", rp.mae_by_horizon(summary)),
                     ("improvement_over_naive", rp.improvement_over_naive(summary)),
                     ("station_mae_ranking", ranking), ("forecast_trace", trace),
                     ("dataset_summary", summary_row)):
        writers.write_snapshot(df, os.path.join(out_dir, name))
    return summary


def export_backtest_results(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None,
                            predictions: DataFrame | None = None) -> DataFrame:
    """Write metrics (CSV), model summary (CSV), dataset summary (JSON) and, when given,
    ``predictions`` (Parquet); read the metrics back with declared types."""
    out_dir = out_dir or new_work_dir(spark, "export")
    metrics = fc.seasonal_naive_metrics(spark, data_dir)
    summary = rp.model_summary(metrics)
    example = rp.median_error_station(rp.station_mae_ranking(metrics))
    ds = rp.dataset_summary(inputs.readings(spark, data_dir), inputs.stations(spark, data_dir),
                            metrics, example)
    metrics_path = writers.export_results(metrics, os.path.join(out_dir, "metrics_csv"), "csv")
    writers.export_results(summary, os.path.join(out_dir, "model_summary_csv"), "csv")
    writers.export_results(ds, os.path.join(out_dir, "dataset_summary_json"), "json")
    if predictions is not None:
        writers.export_results(predictions, os.path.join(out_dir, "predictions_parquet"), "parquet")
    return writers.read_csv_with_schema(spark, metrics_path, METRICS_SCHEMA)


# Holdout comparison on the city hourly series -----------------------------------------

HOLDOUT_SETTINGS = {
    # MLlib's default boosting settings.
    "gbt_a": {"seed": 42},
    # A deeper, slower-learning second setting.
    "gbt_b": {"maxIter": 100, "maxDepth": 6, "stepSize": 0.05, "seed": 42},
}


def _holdout_pipeline(settings: dict) -> Pipeline:
    return Pipeline(stages=[
        Imputer(strategy="median", inputCols=["temp"], outputCols=["temp__imp"]),
        StringIndexer(inputCol="day_name", outputCol="day__idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["day__idx"], outputCols=["day__vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["temp__imp", "hour_d", "day__vec"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="no2_mean", predictionCol="pred", **settings),
    ])


def holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE and RMSE of the weekday-mean baseline and two boosted models on the
    validation part of the city series."""
    split = cut_lineage(fc.chronological_split(spark, data_dir)
                        .withColumn("hour_d", F.col("hour").cast("double")))
    train = split.where(F.col("role") == "train")
    val = split.where(F.col("role") == "validation")
    names = list(HOLDOUT_SETTINGS)
    fitted = in_parallel([lambda s=HOLDOUT_SETTINGS[n]: _holdout_pipeline(s).fit(train) for n in names])
    parts = []
    base = (train.groupBy("day_name").agg(F.avg("no2_mean").alias("pred")))
    parts.append(val.join(F.broadcast(base), "day_name", "left")
                 .select(F.lit("weekday_mean").alias("model"), "no2_mean", "pred"))
    for n, m in zip(names, fitted):
        parts.append(m.transform(val).select(F.lit(n).alias("model"), "no2_mean", "pred"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    err = F.col("no2_mean") - F.col("pred")
    return (rows.groupBy("model").agg(F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"))
            .withColumn("rmse", F.sqrt("mse")))
