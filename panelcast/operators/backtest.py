"""Time-aware backtesting: rolling-origin folds, fold assignment, scaled errors, metrics.

Fold boundaries are a handful of rows (splits x horizons), so they broadcast and the
assignment is a broadcast equi-join on the horizon with range conditions; feature rows
never shuffle for it.  Metrics for overall and per-station scopes come from one
grouping-sets aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numbers import safe_ratio
from panelcast.functions.times import iso_utc_string, utc_to_local

N_SPLITS = 3
VALIDATION_HOURS = 336
MIN_TRAINING_HOURS = 4320
MAX_TRAINING_HOURS = 17520

BASELINE_MODELS = {"seasonal_naive_24h": "baseline_24h", "seasonal_naive_168h": "baseline_168h"}
METRIC_COLUMNS = ["scope", "station_id", "model", "horizon_hours", "fold", "validation_start",
                  "validation_end", "rows", "mae", "rmse", "mase", "smape"]


def _hours(n: Column | int) -> Column:
    return F.make_dt_interval(hours=n if isinstance(n, Column) else F.lit(n))


def fold_boundaries(features: DataFrame, n_splits: int = N_SPLITS,
                    validation_hours: int = VALIDATION_HOURS) -> DataFrame:
    """Validation blocks cut from the last distinct origins of each horizon.

    Returns horizon_hours, fold, validation_start, validation_end (exclusive) and the
    number of distinct origins N.  One task ranks a horizon's distinct origins; hours in
    the span bound them, not the number of readings.
    """
    block = n_splits * validation_hours
    times = features.select("horizon_hours", "prediction_created_at").distinct()
    counts = times.groupBy("horizon_hours").agg(F.count(F.lit(1)).alias("n_origins"))
    newest = Window.partitionBy("horizon_hours").orderBy(F.col("prediction_created_at").desc())
    ranked = times.withColumn("r", F.row_number().over(newest)).where(F.col("r") <= block)
    folds = F.broadcast(ranked.sparkSession.range(1, n_splits + 1).select(
        F.col("id").cast("int").alias("fold")))
    starts = F.lit(block) - (F.col("fold") - 1) * validation_hours
    ends = F.lit(block) - F.col("fold") * validation_hours + 1
    s = (ranked.join(folds, ranked.r == starts)
         .select("horizon_hours", "fold", F.col("prediction_created_at").alias("validation_start")))
    e = (ranked.join(folds, ranked.r == ends)
         .select("horizon_hours", "fold",
                 (F.col("prediction_created_at") + _hours(1)).alias("validation_end")))
    return s.join(e, ["horizon_hours", "fold"]).join(counts, "horizon_hours")


def assign_folds(features: DataFrame, folds: DataFrame,
                 max_training_hours: int = MAX_TRAINING_HOURS) -> DataFrame:
    """Every (feature row, fold) pair where the row trains or validates that fold.

    Training rows end before the validation start by their target time (the embargo)
    and start no earlier than the training cap; a row may serve several folds.
    """
    f = F.broadcast(folds.select("horizon_hours", "fold", "validation_start", "validation_end"))
    pca, tat = F.col("prediction_created_at"), F.col("target_at")
    vs, ve = F.col("validation_start"), F.col("validation_end")
    train = (tat < vs) & (pca >= vs - _hours(max_training_hours))
    valid = (pca >= vs) & (pca < ve)
    joined = features.join(f, "horizon_hours").where(train | valid)
    return joined.withColumn("role", F.when(valid, "validation").otherwise("train"))


def fold_summary(assigned: DataFrame, folds: DataFrame) -> DataFrame:
    """Fold boundaries with their training and validation row counts."""
    counts = assigned.groupBy("horizon_hours", "fold").agg(
        F.count_if(F.col("role") == "train").alias("train_rows"),
        F.count_if(F.col("role") == "validation").alias("validation_rows"))
    return (folds.join(counts, ["horizon_hours", "fold"], "left")
            .select("horizon_hours", "fold", "validation_start", "validation_end",
                    F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
                    F.coalesce("validation_rows", F.lit(0)).cast("long").alias("validation_rows")))


def validate_folds(summary_rows: list, n_splits: int, validation_hours: int,
                   min_training_hours: int) -> None:
    """Fail when a horizon has too few origins or a fold lacks a side (driver-side, tiny)."""
    needed = min_training_hours + n_splits * validation_hours
    for r in summary_rows:
        if r.n_origins < needed:
            raise ValueError(f"horizon {r.horizon_hours}: {r.n_origins} distinct origins, "
                             f"need at least {needed}")
        if r.train_rows == 0 or r.validation_rows == 0:
            raise ValueError(f"horizon {r.horizon_hours} fold {r.fold}: empty training or "
                             "validation side")


def mase_scales(assigned: DataFrame) -> DataFrame:
    """Per fold and station: mean |target - weekly baseline| over its training rows."""
    return (assigned.where(F.col("role") == "train")
            .groupBy("horizon_hours", "fold", "station_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.abs(F.col("target_no2_ug_m3") - F.col("baseline_168h"))).alias("scale")))


def error_aggregates(actual: Column, predicted: Column) -> list[Column]:
    """rows, mae, rmse and smape of predicted against actual (0/0 sMAPE terms count as 0)."""
    err = actual - predicted
    denom = F.abs(actual) + F.abs(predicted)
    term = F.when(denom == 0, F.lit(0.0)).otherwise(F.lit(2.0) * F.abs(err) / denom)
    return [F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"),
            F.sqrt(F.avg(err * err)).alias("rmse"), (F.avg(term) * 100.0).alias("smape")]


def evaluate(predictions: DataFrame, scales: DataFrame) -> DataFrame:
    """Overall and per-station metrics of predictions against targets.

    ``predictions`` holds station_id, prediction_created_at, horizon_hours, fold, model,
    actual and predicted.  MASE divides by the station's scale, or by the fold's mean
    station scale for overall rows and stations without training rows; a zero scale
    gives NULL.
    """
    keys = ["model", "horizon_hours", "fold"]
    grouped = predictions.groupingSets([keys, keys + ["station_id"]], *keys, "station_id")
    m = grouped.agg(*error_aggregates(F.col("actual"), F.col("predicted")),
                    F.min("prediction_created_at").alias("first_origin"),
                    F.max("prediction_created_at").alias("last_origin"),
                    F.grouping("station_id").alias("_overall"))
    fold_mean = scales.groupBy("horizon_hours", "fold").agg(F.avg("scale").alias("mean_scale"))
    station_scale = scales.select("horizon_hours", "fold", "station_id",
                                  F.col("scale").alias("station_scale"))
    with_scale = (m.join(F.broadcast(fold_mean), ["horizon_hours", "fold"], "left")
                  .join(station_scale, ["horizon_hours", "fold", "station_id"], "left"))
    overall = F.col("_overall") == 1
    scale = F.when(overall, F.col("mean_scale")).otherwise(
        F.coalesce(F.col("station_scale"), F.col("mean_scale")))
    return with_scale.select(
        F.when(overall, "overall").otherwise("station").alias("scope"),
        F.when(overall, F.lit(None).cast("string")).otherwise(F.col("station_id")).alias("station_id"),
        "model", F.col("horizon_hours").cast("int").alias("horizon_hours"),
        F.col("fold").cast("int").alias("fold"),
        iso_utc_string(F.col("first_origin")).alias("validation_start"),
        iso_utc_string(F.col("last_origin")).alias("validation_end"),
        F.col("rows").cast("long").alias("rows"), "mae", "rmse",
        F.when(scale != 0, safe_ratio(F.col("mae"), scale)).alias("mase"), "smape")


def baseline_predictions(validation: DataFrame) -> DataFrame:
    """Validation rows once per seasonal baseline model, as (model, actual, predicted)."""
    models = F.array(*[F.struct(F.lit(name).alias("model"), F.col(col).alias("predicted"))
                       for name, col in BASELINE_MODELS.items()])
    return validation.select("station_id", "prediction_created_at", "horizon_hours", "fold",
                             F.col("target_no2_ug_m3").alias("actual"), F.inline(models))


def backtest_baselines(assigned: DataFrame) -> DataFrame:
    """Metrics of both seasonal naive forecasts on every fold and horizon."""
    validation = assigned.where(F.col("role") == "validation")
    return evaluate(baseline_predictions(validation), mase_scales(assigned))


def error_by_target_hour(assigned: DataFrame) -> DataFrame:
    """Validation error of both seasonal baselines by horizon and local hour of the target.

    Pooled over folds: one row per (model, horizon_hours, target_local_hour) with rows, MAE,
    RMSE and sMAPE.  It shows at which hours of the day forecasts fail.  A plain grouped
    aggregate, combined map-side, so its output is at most models x horizons x 24 rows.
    """
    preds = baseline_predictions(assigned.where(F.col("role") == "validation"))
    target_at = F.col("prediction_created_at") + _hours(F.col("horizon_hours"))
    hour = F.hour(utc_to_local(target_at)).cast("int").alias("target_local_hour")
    out = preds.groupBy("model", F.col("horizon_hours").cast("int").alias("horizon_hours"),
                        hour).agg(*error_aggregates(F.col("actual"), F.col("predicted")))
    return out.select("model", "horizon_hours", "target_local_hour",
                      F.col("rows").cast("long").alias("rows"), "mae", "rmse", "smape")


def station_naive_error(features_24: DataFrame) -> DataFrame:
    """Per station, metrics of the 24-hour persistence forecast over all origins."""
    a, p = F.col("target_no2_ug_m3"), F.col("baseline_24h")
    agg = features_24.groupBy("station_id").agg(
        *error_aggregates(a, p),
        F.avg(F.abs(a - F.col("baseline_168h"))).alias("scale"))
    return agg.select("station_id", F.col("rows").cast("long").alias("rows"), "mae", "rmse",
                      F.when(F.col("scale") != 0, safe_ratio(F.col("mae"), F.col("scale")))
                      .alias("mase"), "smape")


def latest_fresh_origins(features: DataFrame, max_staleness_hours: int = 336) -> DataFrame:
    """Each station's newest origin per horizon, if within the limit of the newest overall."""
    per_station = features.groupBy("horizon_hours", "station_id").agg(
        F.max("prediction_created_at").alias("prediction_created_at"))
    newest = features.groupBy("horizon_hours").agg(F.max("prediction_created_at").alias("newest"))
    fresh = (per_station.join(F.broadcast(newest), "horizon_hours")
             .where(F.col("prediction_created_at")
                    >= F.col("newest") - _hours(max_staleness_hours)))
    return fresh.select("horizon_hours", "station_id", "prediction_created_at",
                        (F.col("prediction_created_at") + _hours(F.col("horizon_hours")))
                        .alias("target_at"))


def station_scorecard(metrics: DataFrame) -> DataFrame:
    """Per station and horizon: fold-mean MAE of both baselines, the better one and its rank."""
    st = metrics.where(F.col("scope") == "station")
    agg = st.groupBy("station_id", "horizon_hours").agg(
        F.avg(F.when(F.col("model") == "seasonal_naive_24h", F.col("mae"))).alias("mae_24h"),
        F.avg(F.when(F.col("model") == "seasonal_naive_168h", F.col("mae"))).alias("mae_168h"))
    use_168 = F.col("mae_24h").isNull() | (F.col("mae_168h") < F.col("mae_24h"))
    best = agg.select(
        "station_id", "horizon_hours", "mae_24h", "mae_168h",
        F.when(use_168, "seasonal_naive_168h").otherwise("seasonal_naive_24h").alias("best_model"),
        F.when(use_168, F.col("mae_168h")).otherwise(F.col("mae_24h")).alias("best_mae"))
    # One row per station and horizon: a window per horizon over station-sized data.
    rank = F.rank().over(Window.partitionBy("horizon_hours").orderBy("best_mae"))
    return best.withColumn("rank", rank.cast("int"))


def chronological_split(series: DataFrame, order_col: str = "local_hour",
                        train: tuple[int, int] = (7, 10), validation: tuple[int, int] = (9, 10),
                        ) -> DataFrame:
    """Role by position in time order: train below floor(0.7 n), validation below floor(0.9 n).

    The fractions are exact ratios, so the cut points are integer arithmetic.  The
    input is an aggregated series (one row per hour), bounded by the time span.
    """
    ordered = Window.orderBy(order_col)
    ranked = (series.withColumn("_i", F.row_number().over(ordered) - 1)
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy())))
    exact_train = F.expr(f"n * {train[0]} div {train[1]}")
    exact_val = F.expr(f"n * {validation[0]} div {validation[1]}")
    role = (F.when(F.col("_i") < exact_train, "train")
            .when(F.col("_i") < exact_val, "validation").otherwise("test"))
    return ranked.withColumn("role", role).drop("_i", "n")


def weekday_mean_baseline(split: DataFrame) -> DataFrame:
    """Training mean per weekday applied to validation hours, with MAE and MSE."""
    base = (split.where(F.col("role") == "train").groupBy("day_name")
            .agg(F.avg("no2_mean").alias("baseline")))
    val = split.where(F.col("role") == "validation").join(F.broadcast(base), "day_name", "left")
    err = F.col("no2_mean") - F.col("baseline")
    return val.groupBy("day_name").agg(
        F.first("baseline", ignorenulls=True).alias("baseline"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"))


def prediction_intervals(scored: DataFrame, folds: DataFrame, share: float = 0.9,
                         least_errors: int = 100) -> DataFrame:
    """A range for every forecast of the last fold, from the errors of the earlier folds.

    ``share`` of the errors known before the last fold began lie within the range: those of
    the same station and horizon, or of the horizon alone where a station has fewer than
    ``least_errors``.  Without any earlier error the range is null.
    """
    last = folds.groupBy("horizon_hours").agg(F.max_by(F.struct("fold", "validation_start"), "fold").alias("last"))
    placed = scored.join(F.broadcast(last), "horizon_hours")
    error = F.col("target_no2_ug_m3") - F.col("predicted_no2_ug_m3")
    known = placed.where((F.col("fold") < F.col("last.fold")) & (F.col("target_at") < F.col("last.validation_start")))
    tails = F.percentile(error, F.array(F.lit((1 - share) / 2), F.lit((1 + share) / 2)))
    own = known.groupBy("horizon_hours", "station_id").agg(tails.alias("own"), F.count(F.lit(1)).alias("errors"))
    every = known.groupBy("horizon_hours").agg(tails.alias("every"))
    tail = F.when(F.col("errors") >= least_errors, F.col("own")).otherwise(F.col("every"))
    predicted, actual = F.col("predicted_no2_ug_m3"), F.col("target_no2_ug_m3")
    return (placed.where(F.col("fold") == F.col("last.fold"))
            .join(own, ["horizon_hours", "station_id"], "left").join(F.broadcast(every), "horizon_hours", "left")
            .select("station_id", "prediction_created_at", "horizon_hours", "target_at", predicted.alias("predicted"),
                    (predicted + tail[0]).alias("lower"), (predicted + tail[1]).alias("upper"), actual.alias("actual"))
            .withColumn("covered", F.col("actual").between(F.col("lower"), F.col("upper"))))


def score_issued(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Issued forecasts with what was measured since, their status and absolute error.

    'matured' forecasts have a measured value at their target hour; others are 'missing' once
    the panel reaches past that hour, else 'pending'.
    """
    measured = panel.select("station_id", F.col("prediction_created_at").alias("target_at"), F.col("no2_ug_m3").alias("actual"))
    newest = F.lit(panel.agg(F.max("prediction_created_at")).first()[0])
    status = (F.when(F.col("actual").isNotNull(), "matured")
              .when(F.col("target_at") <= newest, "missing").otherwise("pending"))
    return (forecasts.join(measured, ["station_id", "target_at"], "left")
            .select("station_id", "prediction_created_at", "target_at", "horizon_hours", "model_version", "predicted",
                    "actual", status.alias("status"), F.abs(F.col("actual") - F.col("predicted")).alias("absolute_error")))
