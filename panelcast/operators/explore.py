"""Exploratory analyses of readings: time profiles, rankings, correlation, trends, legacy joins.

Profiles aggregate with partial (map-side) aggregation, so the shuffle carries one row
per group and partition.  Rankings run only on those small aggregates (at most one row
per hour, date, weekday or station), never on row-level data.
"""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numbers import mean_half_even, safe_ratio
from panelcast.functions.times import day_name, utc_to_local


def with_local_time(readings: DataFrame) -> DataFrame:
    """Adds ``local_time``: the Europe/Madrid wall clock of ``observed_at``."""
    return readings.withColumn("local_time", utc_to_local(F.col("observed_at")))


def _mean_by(readings: DataFrame, key) -> DataFrame:
    return (with_local_time(readings).groupBy(key)
            .agg(F.avg("no2_ug_m3").alias("mean_no2"), F.count(F.lit(1)).alias("rows")))


def hour_profile(readings: DataFrame) -> DataFrame:
    return _mean_by(readings, F.hour("local_time").alias("hour"))


def daily_profile(readings: DataFrame) -> DataFrame:
    return _mean_by(readings, F.to_date("local_time").alias("obs_date"))


def month_profile(readings: DataFrame) -> DataFrame:
    return _mean_by(readings, F.month("local_time").alias("month"))


def weekday_profile(readings: DataFrame) -> DataFrame:
    """Mean by English weekday name with rank 1 for the highest mean (ties share)."""
    prof = _mean_by(readings, day_name(F.col("local_time")).alias("day_name"))
    # At most seven rows: a single-partition window is fine here.
    rank = F.rank().over(Window.orderBy(F.col("mean_no2").desc()))
    return prof.select("day_name", "mean_no2", rank.cast("int").alias("rank"))


def peak_weekend_profile(readings: DataFrame) -> DataFrame:
    """Peak (local 7-9 or 17-19) against off-peak, weekday against weekend."""
    local = F.col("local_time")
    h = F.hour(local)
    is_peak = h.between(7, 9) | h.between(17, 19)
    is_weekend = F.weekday(local) >= 5
    return _mean_by(readings, [is_peak.alias("is_peak"), is_weekend.alias("is_weekend")])


def station_month_profile(readings: DataFrame, stations: DataFrame,
                          names: list[str] | None = None) -> DataFrame:
    """Monthly means of the named stations (all names by default); shared names pool."""
    dim = stations.select("station_id", "station_name")
    if names is not None:
        dim = dim.where(F.col("station_name").isin(names))
    joined = with_local_time(readings).join(dim, "station_id", "inner")
    return (joined.groupBy(F.month("local_time").alias("month"), "station_name")
            .agg(F.avg("no2_ug_m3").alias("mean_no2"), F.count(F.lit(1)).alias("rows")))


def city_hourly_mean(readings: DataFrame, temperatures: DataFrame) -> DataFrame:
    """City mean per local wall-clock hour (rounded half-even to 2 places) with the
    logged temperature of that hour (smallest non-null of repeats)."""
    means = (with_local_time(readings).groupBy(F.col("local_time").alias("local_hour"))
             .agg(mean_half_even("no2_ug_m3", 2).alias("no2_mean")))
    temps = temperature_by_local_hour(temperatures)
    return means.join(temps, "local_hour", "left").select(
        "local_hour", "no2_mean", "temp")


def temperature_by_local_hour(temperatures: DataFrame) -> DataFrame:
    """One row per local hour of the temperature log: label n is hour n-1; min non-null."""
    hour = F.col("hour") - F.lit(1)
    local_hour = F.try_make_timestamp_ntz(
        F.year(F.to_date("date")), F.month(F.to_date("date")), F.dayofmonth(F.to_date("date")),
        hour, F.lit(0), F.lit(0))
    return (temperatures.select(local_hour.alias("local_hour"), "temp")
            .where(F.col("local_hour").isNotNull())
            .groupBy("local_hour").agg(F.min("temp").alias("temp")))


def station_means(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id").agg(F.avg("no2_ug_m3").alias("mean_no2"),
                                              F.count(F.lit(1)).alias("rows"))


def station_geo_means(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Station mean NO2 with name, coordinates and altitude (NULL when not catalogued)."""
    dim = stations.select("station_id", "station_name", "latitude", "longitude", "altitude_m")
    return (station_means(readings).join(dim, "station_id", "left")
            .select("station_id", "mean_no2", "rows", "station_name", "latitude", "longitude",
                    "altitude_m"))


def extreme_stations(readings: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` lowest and ``k`` highest station means; ties to the smaller id."""
    means = station_means(readings).where(F.col("station_id").isNotNull())
    low = F.row_number().over(Window.orderBy(F.col("mean_no2").asc(), F.col("station_id").asc()))
    high = F.row_number().over(Window.orderBy(F.col("mean_no2").desc(), F.col("station_id").asc()))
    lowest = (means.select("station_id", "mean_no2", low.alias("rank")).where(F.col("rank") <= k)
              .withColumn("side", F.lit("lowest")))
    highest = (means.select("station_id", "mean_no2", high.alias("rank")).where(F.col("rank") <= k)
               .withColumn("side", F.lit("highest")))
    return lowest.unionByName(highest).select("side", F.col("rank").cast("int").alias("rank"),
                                              "station_id", "mean_no2")


def top_periods(hours: DataFrame, days: DataFrame, n_hours: int = 4, n_days: int = 2) -> DataFrame:
    """Worst hours of the day and worst dates by mean; ties to the earlier period."""
    h = (hours.select(F.col("hour").cast("string").alias("period"), "mean_no2",
                      F.row_number().over(Window.orderBy(F.col("mean_no2").desc(), F.col("hour")))
                      .alias("rank"))
         .where(F.col("rank") <= n_hours).withColumn("kind", F.lit("hour")))
    d = (days.select(F.date_format("obs_date", "yyyy-MM-dd").alias("period"), "mean_no2",
                     F.row_number().over(Window.orderBy(F.col("mean_no2").desc(), F.col("obs_date")))
                     .alias("rank"))
         .where(F.col("rank") <= n_days).withColumn("kind", F.lit("date")))
    return h.unionByName(d).select("kind", F.col("rank").cast("int").alias("rank"), "period",
                                   "mean_no2")


def worst_missing_day(legacy: DataFrame) -> DataFrame:
    """The date with most NULL values; earliest on ties."""
    per_day = (legacy.groupBy(F.to_date("time").alias("obs_date"))
               .agg(F.count_if(F.col("value").isNull()).alias("missing")))
    return per_day.orderBy(F.col("missing").desc(), F.col("obs_date").asc()).limit(1)


def pairwise_correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, in one aggregate.

    NULL when fewer than two complete rows or a column is constant over them.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(ya, xb).alias(f"n{i}"), F.regr_sxy(ya, xb).alias(f"sxy{i}"),
                 F.regr_sxx(ya, xb).alias(f"sxx{i}"), F.regr_syy(ya, xb).alias(f"syy{i}")]
    row = df.agg(*aggs)
    structs = []
    index = {p: i for i, p in enumerate(pairs)}
    for a, b in product(columns, columns):
        i = index.get((a, b), index.get((b, a)))
        n = F.col(f"n{i}")
        ok = (n >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0)
        r = F.lit(1.0) if a == b else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"sxy{i}") / F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                n.cast("long").alias("n"), F.when(ok, r).alias("r")))
    return row.select(F.inline(F.array(*structs)))


def least_squares(df: DataFrame, y: str, x: str, relation: str) -> DataFrame:
    """n, slope and intercept of y on x over complete rows; NULL when n < 2 or x constant."""
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    row = df.agg(F.regr_count(yc, xc).alias("n"), F.regr_sxx(yc, xc).alias("sxx"),
                 F.regr_slope(yc, xc).alias("slope"), F.regr_intercept(yc, xc).alias("intercept"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    return row.select(F.lit(relation).alias("relation"), F.col("n").cast("long").alias("n"),
                      F.when(ok, F.col("slope")).alias("slope"),
                      F.when(ok, F.col("intercept")).alias("intercept"))


def describe_columns(df: DataFrame, columns: list[str],
                     quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, linear-interpolated quartiles and max per column.

    Quartiles are exact without holding a column in one buffer: a frequency table of
    (column, value) is built with partial aggregation, cumulative counts run per column
    over its distinct values, and the order statistics at positions p*(n-1) are looked
    up by range.  The per-column window holds distinct values, which measurement
    resolution bounds, not rows.
    """
    spark = df.sparkSession
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                      for c in columns])
    long = df.select(F.inline(pairs)).where(F.col("v").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    freq = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("column_name").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    freq = freq.withColumn("end", F.sum("k").over(w)).withColumn("start", F.col("end") - F.col("k"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    targets = (moments.select("column_name", "count", F.explode(qs).alias("q"))
               .withColumn("pos", F.col("q") * (F.col("count") - 1))
               .withColumn("lo", F.floor("pos")).withColumn("hi", F.ceil("pos")))

    def value_at(idx: str, name: str) -> DataFrame:
        t = targets.select(F.col("column_name").alias("t_col"), "q", "pos", "lo",
                           F.col(idx).alias("idx"))
        f = freq.select(F.col("column_name").alias("f_col"), F.col("v").alias(name), "start", "end")
        cond = (F.col("t_col") == F.col("f_col")) & (F.col("start") <= F.col("idx")) \
            & (F.col("idx") < F.col("end"))
        return (F.broadcast(t).join(f, cond)
                .select(F.col("t_col").alias("column_name"), "q", "pos", "lo", name))

    lo = value_at("lo", "v_lo")
    hi = value_at("hi", "v_hi").select("column_name", "q", "v_hi")
    qv = (lo.join(hi, ["column_name", "q"])
          .select("column_name", "q",
                  (F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo")))
                  .alias("qv")))
    wide = qv.groupBy("column_name").pivot("q", [float(q) for q in quantiles]).agg(F.first("qv"))
    renamed = wide.select("column_name", *[F.col(f"`{float(q)}`").alias(f"q{int(round(q * 100))}")
                                            for q in quantiles])
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(moments, "column_name", "left").join(renamed, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", *[f"q{int(round(q * 100))}" for q in quantiles], "max")


def enrich_with_temperature(legacy: DataFrame, temperatures: DataFrame,
                            stations: DataFrame) -> DataFrame:
    """Legacy rows with the city temperature of their hour and station attributes.

    Both lookups are many-to-one on unique keys, so every input row appears once.
    """
    temps = (temperatures.select(F.to_date("date").alias("t_date"),
                                 F.col("hour").alias("t_label"), "temp")
             .groupBy("t_date", "t_label").agg(F.min("temp").alias("temp")))
    dim = stations.select("station_id", "station_name", "station_type", "altitude_m",
                          "longitude", "latitude")
    keyed = legacy.withColumn("t_date", F.to_date("time")).withColumn(
        "t_label", F.hour("time") + F.lit(1))
    return (keyed.join(temps, ["t_date", "t_label"], "left")
            .join(dim, "station_id", "left")
            .select("source_file", "line_number", "station_id", "time", "value", "temp",
                    "station_name", "station_type", "altitude_m", "longitude", "latitude"))


def impute_daily_mean(legacy: DataFrame) -> DataFrame:
    """Fill a missing value with that date's mean over all stations and repeats."""
    day = F.to_date("time")
    means = legacy.groupBy(day.alias("d")).agg(F.avg("value").alias("day_mean"))
    joined = legacy.withColumn("d", day).join(means, "d", "left")
    return joined.select(
        "source_file", "line_number", "station_id", "time",
        F.coalesce("value", "day_mean").alias("value"),
        (F.col("value").isNull() & F.col("day_mean").isNotNull()).alias("imputed"))


def api_weather_join(api: DataFrame, weather: DataFrame) -> DataFrame:
    """Pollutant feed rows whose hour has weather, with temperature and wind speed."""
    w = weather.select(F.col("observed_at").alias("time"), "temperature_2m", "wind_speed_10m")
    return (api.join(w, "time", "inner")
            .select("time", "pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "ozone",
                    "temperature_2m", "wind_speed_10m"))


def weather_sensitivity(hourly: DataFrame) -> DataFrame:
    """Per station: correlation and slope of NO2 against temperature, correlation with wind."""
    y = F.col("no2_ug_m3").cast("double")
    t, w = F.col("temperature_2m"), F.col("wind_speed_10m")
    agg = hourly.groupBy("station_id").agg(
        F.regr_count(y, t).alias("n_temp"), F.regr_sxx(y, t).alias("tx"),
        F.regr_syy(y, t).alias("ty"), F.regr_sxy(y, t).alias("txy"),
        F.regr_count(y, w).alias("n_wind"), F.regr_sxx(y, w).alias("wx"),
        F.regr_syy(y, w).alias("wy"), F.regr_sxy(y, w).alias("wxy"))

    def corr(n, sxx, syy, sxy):
        ok = (F.col(n) >= 2) & (F.col(sxx) > 0) & (F.col(syy) > 0)
        return F.when(ok, F.col(sxy) / F.sqrt(F.col(sxx) * F.col(syy)))

    slope_ok = (F.col("n_temp") >= 2) & (F.col("tx") > 0) & (F.col("ty") > 0)
    return agg.select(
        "station_id", F.col("n_temp").cast("long").alias("n_temp"),
        corr("n_temp", "tx", "ty", "txy").alias("r_temp"),
        F.when(slope_ok, safe_ratio(F.col("txy"), F.col("tx"))).alias("slope_temp"),
        F.col("n_wind").cast("long").alias("n_wind"),
        corr("n_wind", "wx", "wy", "wxy").alias("r_wind"))


def approx_station_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station exact count and approximate 5th, 50th and 95th percentiles.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), so a hot station costs memory proportional to the sketch, not its rows.
    """
    q = F.percentile_approx("no2_ug_m3", [0.05, 0.5, 0.95], accuracy)
    agg = readings.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("station_id", "rows", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p95"))


def ordered_preview(df: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order (Spark plans a top-k, not a full sort)."""
    return df.orderBy(*keys).limit(n)


def slice_readings(df: DataFrame, station_names: list[str] | None = None,
                   missing_on=None, exclude_time=None, time_col: str = "time",
                   value_col: str = "value") -> DataFrame:
    """Notebook-style slices: named stations, one day's missing values, or all rows but
    one timestamp.  Each argument adds one predicate."""
    out = df
    if station_names is not None:
        out = out.where(F.col("station_name").isin(station_names))
    if missing_on is not None:
        out = out.where((F.to_date(time_col) == F.lit(missing_on)) & F.col(value_col).isNull())
    if exclude_time is not None:
        out = out.where(F.col(time_col) != F.lit(exclude_time))
    return out


def numbered_extract(readings: DataFrame, stations: DataFrame, first: date, last: date,
                     station_ids: list[str] | None = None) -> DataFrame:
    """Readings from ``first`` to ``last`` (local dates, both included), numbered by time per station.

    Without ``station_ids`` all stations count.  Uncatalogued ones have no name; readings
    without a station id are left out.
    """
    chosen = with_local_time(readings).where(
        F.col("station_id").isNotNull() & F.to_date("local_time").between(F.lit(first), F.lit(last)))
    if station_ids is not None:
        chosen = chosen.where(F.col("station_id").isin(station_ids))
    line = F.row_number().over(Window.partitionBy("station_id").orderBy("observed_at")).cast("long")
    return (chosen.withColumn("line", line).join(stations.select("station_id", "station_name"), "station_id", "left")
            .select("station_id", "line", "station_name", "observed_at", "local_time", "no2_ug_m3"))
