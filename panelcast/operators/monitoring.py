"""Network monitoring: limits and air quality, special days, seasonality, wind, drift, outages, revisions.

Everything first shrinks to one row per station and hour, day or year with partial
aggregation.  Windows over one station then hold a row per day or hour of its span, however
many lines were delivered for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numbers import parse_decimal, parse_int, safe_ratio
from panelcast.functions.text import clean_flag, strip
from panelcast.functions.times import local_date
from panelcast.operators.explore import with_local_time
from panelcast.operators.readings import pollutant_lines

# Pollutant codes of the day records, and the index limits of each in micrograms per cubic metre.
POLLUTANTS = {"no2": 8, "o3": 14, "so2": 1, "pm10": 10, "pm2_5": 9}
INDEX_LIMITS = {
    "no2": (10, 25, 60, 100, 150),
    "o3": (60, 100, 120, 160, 180),
    "so2": (20, 40, 125, 190, 275),
    "pm10": (15, 45, 120, 195, 270),
    "pm2_5": (5, 15, 50, 90, 140),
}
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
# Fixed public holidays as month and day.  A full date names a single day instead.
HOLIDAYS = ("01-01", "01-06", "05-01", "08-15", "10-12", "11-01", "12-06", "12-08", "12-25")


def annual_limit_report(readings: DataFrame, hourly_limit: float = 200, allowed_hours: int = 18,
                        annual_limit: float = 40, min_coverage: float = 90) -> DataFrame:
    """Verdict on the legal limits per station and local year, with the coverage behind it.

    Too many hours over the hourly limit count whatever the coverage; the annual mean
    counts only with enough of it.  A value equal to a limit keeps it.
    """
    yearly = (with_local_time(readings).where(F.col("station_id").isNotNull())
              .groupBy("station_id", F.year("local_time").alias("year"))
              .agg(F.count("*").alias("valid_hours"), F.avg("no2_ug_m3").alias("mean_no2"),
                   F.max("no2_ug_m3").alias("max_no2"),
                   F.count_if(F.col("no2_ug_m3") > hourly_limit).alias("hours_over")))
    hours = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))) * 24
    # Rounding takes away the noise of the floating-point sum, so a mean at the limit keeps it.
    status = (F.when(F.col("hours_over") > allowed_hours, "exceeded")
              .when(F.col("coverage_percent") < min_coverage, "incomplete")
              .when(F.round("mean_no2", 9) > annual_limit, "exceeded").otherwise("met"))
    return yearly.withColumn("coverage_percent", 100 * F.col("valid_hours") / hours).select(
        "station_id", "year", "valid_hours", "coverage_percent", "mean_no2", "max_no2",
        "hours_over", status.alias("status"))


def station_daily_means(readings: DataFrame) -> DataFrame:
    """(station_id, obs_date, value): mean NO2 of every station and local date with readings."""
    return (with_local_time(readings).where(F.col("station_id").isNotNull())
            .groupBy("station_id", F.to_date("local_time").alias("obs_date"))
            .agg(F.avg("no2_ug_m3").alias("value")))


def event_day_impact(readings: DataFrame, events: tuple[str, ...] = HOLIDAYS,
                     reach_days: int = 28) -> DataFrame:
    """Daily mean on event days against the same weekday nearby, per station.

    ``events`` are 'MM-dd' for every year or 'yyyy-MM-dd' for one day.  Normal days lie at
    most ``reach_days`` before or after and are no events themselves.
    """
    day = F.col("obs_date")
    is_event = F.date_format(day, "MM-dd").isin(*events) | F.date_format(day, "yyyy-MM-dd").isin(*events)
    near = (Window.partitionBy("station_id", F.weekday(day)).orderBy(F.unix_date(day))
            .rangeBetween(-reach_days, reach_days))
    normal = F.when(~F.col("is_event"), F.col("value"))
    difference = F.col("event_mean") - F.col("normal_mean")
    return (station_daily_means(readings).withColumn("is_event", is_event)
            .select("station_id", day.alias("event_date"), "is_event", F.col("value").alias("event_mean"),
                    F.count(normal).over(near).alias("normal_days"), F.avg(normal).over(near).alias("normal_mean"))
            .where("is_event").drop("is_event")
            .withColumns({"difference": difference,
                          "percent": safe_ratio(100 * difference, F.col("normal_mean"))}))


def seasonal_decomposition(readings: DataFrame) -> DataFrame:
    """Daily NO2 of each station as trend (centred week) + weekday pattern + residual.

    The trend needs all seven days.  The pattern needs a trend on every weekday; its seven
    values add up to 0.
    """
    station = Window.partitionBy("station_id")
    week = station.orderBy(F.unix_date("obs_date")).rangeBetween(-3, 3)
    trended = station_daily_means(readings).withColumn(
        "trend", F.when(F.count("value").over(week) == 7, F.avg("value").over(week)))
    weekday, detrended = F.weekday("obs_date"), F.col("value") - F.col("trend")
    means = [F.avg(F.when(weekday == d, detrended)).over(station) for d in range(7)]
    pattern = trended.withColumn("means", F.array(*means))
    center = sum(F.col("means")[d] for d in range(7)) / 7   # null if any weekday has no mean
    return (pattern.withColumn("seasonal", F.col("means")[weekday] - center).drop("means")
            .withColumn("residual", F.col("value") - F.col("trend") - F.col("seasonal")))


def sensor_outages(readings: DataFrame, rejected: DataFrame) -> DataFrame:
    """Stretches of hours without a value between two readings of a station, with their cause.

    ``rejected`` holds the delivered cells that normalization dropped (station_id,
    observed_at).  An outage is 'rejected' when every hour of it has such a cell, 'missing'
    when none has, else 'mixed'.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    cells = (readings.select("station_id", "observed_at", "no2_ug_m3")
             .unionByName(rejected.select("station_id", "observed_at"), allowMissingColumns=True)
             .dropna(subset=["station_id", "observed_at"])
             .groupBy("station_id", "observed_at").agg(F.avg("no2_ug_m3").alias("value")))
    measured = F.when(F.col("value").isNotNull(), F.col("observed_at"))
    in_order = Window.partitionBy("station_id").orderBy("observed_at")
    # One row per reading: its value and the rejected hours up to the next reading.
    spans = (cells.withColumn("last_at", F.last(measured, ignorenulls=True).over(in_order))
             .where("last_at IS NOT NULL").groupBy("station_id", "last_at")
             .agg(F.max("value").alias("value_before"), F.count_if(F.col("value").isNull()).alias("rejected_hours")))
    by_reading = Window.partitionBy("station_id").orderBy("last_at")
    gaps = spans.withColumns({"next_at": F.lead("last_at").over(by_reading),
                              "value_after": F.lead("value_before").over(by_reading)})
    hours = F.timestamp_diff("HOUR", F.col("last_at"), F.col("next_at")) - 1
    cause = (F.when(F.col("rejected_hours") == F.col("hours"), "rejected")
             .when(F.col("rejected_hours") == 0, "missing").otherwise("mixed"))
    return gaps.withColumn("hours", hours).where("hours > 0").select(
        "station_id", (F.col("last_at") + hour).alias("started_at"), (F.col("next_at") - hour).alias("ended_at"),
        "hours", "value_before", "value_after", "rejected_hours", cause.alias("cause"))


def air_quality_index(hourly: DataFrame, limits: dict[str, tuple[float, ...]] = INDEX_LIMITS) -> DataFrame:
    """Index level of each row and the pollutant behind it.

    ``hourly`` has a column for every pollutant in ``limits``.  A value's level is 1 plus the
    limits that it exceeds; the worst one counts, and on a tie the pollutant named first.
    """
    levels = {name: F.when(F.col(name).isNotNull(), sum(((F.col(name) > limit).cast("int") for limit in bounds), F.lit(1)))
              for name, bounds in limits.items()}
    main = F.coalesce(*[F.when(level == F.col("level"), F.lit(name)) for name, level in levels.items()])
    return hourly.withColumn("level", F.greatest(*levels.values())).withColumn("main_pollutant", main)


def pollution_rose(hourly: DataFrame, speed_limits: tuple[float, ...] = (5, 10, 20)) -> DataFrame:
    """NO2 of each station by the sector that the wind comes from and by its speed.

    A sector is centred on its direction and includes its lower edge.  The speed band counts
    the limits reached.  Hours without direction or speed are left out; the shares of a
    station's summed NO2 add up to 100.
    """
    turned = F.pmod(F.col("wind_direction_10m") + 180 / len(SECTORS), F.lit(360.0))
    sector = F.array(*map(F.lit, SECTORS))[F.floor(turned * len(SECTORS) / 360).cast("int")]
    band = sum(((F.col("wind_speed_10m") >= limit).cast("int") for limit in speed_limits), F.lit(0))
    cells = (hourly.dropna(subset=["wind_direction_10m", "wind_speed_10m"])
             .groupBy("station_id", sector.alias("sector"), band.alias("speed_band"))
             .agg(F.count("*").alias("hours"), F.avg("no2_ug_m3").alias("mean_no2"), F.sum("no2_ug_m3").alias("total")))
    share = safe_ratio(100 * F.col("total"), F.sum("total").over(Window.partitionBy("station_id")))
    return cells.withColumn("share_percent", share).drop("total")


def network_reference(readings: DataFrame) -> DataFrame:
    """Add ``reference``: the median of all other stations at the same time.

    ``readings`` has one row per station and time.  Without one of its rows, the middle of a
    sorted hour moves by at most one place, so three values of the hour answer for all of its
    rows.  Times with a single station are left out.
    """
    hour, value = Window.partitionBy("observed_at"), F.col("no2_ug_m3")
    ranked = (readings.withColumn("rank", F.row_number().over(hour.orderBy("no2_ug_m3")))
              .withColumn("middle", F.floor(F.count("*").over(hour) / 2))
              .withColumn("even", F.count("*").over(hour) % 2 == 0))
    around = [F.max(F.when(F.col("rank") == F.col("middle") + i, value)).over(hour) for i in range(3)]
    placed = ranked.where("middle > 0").withColumns({f"m{i}": v for i, v in enumerate(around)})
    # The others' values at places ``middle`` and ``middle`` + 1: those from this row's rank on move up.
    lower = F.when(F.col("middle") < F.col("rank"), F.col("m0")).otherwise(F.col("m1"))
    upper = F.when(F.col("middle") + 1 < F.col("rank"), F.col("m1")).otherwise(F.col("m2"))
    reference = F.when(F.col("even"), lower).otherwise((lower + upper) / 2)
    return placed.withColumn("reference", reference).drop("rank", "middle", "even", "m0", "m1", "m2")


def sensor_drift(readings: DataFrame) -> DataFrame:
    """Monthly mean difference of each station from the rest of the network, and its change in a year."""
    compared = network_reference(readings.where("station_id IS NOT NULL").select("station_id", "observed_at", "no2_ug_m3"))
    monthly = (with_local_time(compared).groupBy("station_id", F.trunc("local_time", "month").alias("month"))
               .agg(F.count("*").alias("hours"), F.avg("no2_ug_m3").alias("mean_no2"),
                    F.avg(F.col("no2_ug_m3") - F.col("reference")).alias("mean_difference")))
    year_before = (Window.partitionBy("station_id").orderBy(12 * F.year("month") + F.month("month"))
                   .rangeBetween(-12, -12))
    return monthly.withColumn("yearly_change", F.col("mean_difference") - F.first("mean_difference").over(year_before))


def _is_valid(value: Column, flag: Column) -> Column:
    return F.coalesce((flag == "V") & (value >= 0), F.lit(False))


def reading_revisions(day_records: DataFrame) -> DataFrame:
    """Hour cells whose last delivery differs from the first in value or flag.

    Deliveries are ordered by file, then line.  A line carries all 24 hours of its day, so
    whole lines are compared and only their changed hours become rows.
    """
    def cells(prefix: str) -> Column:
        return F.array(*[f"{prefix}{i:02d}" for i in range(1, 25)])

    lines = pollutant_lines(day_records).select(
        strip("punto_muestreo").alias("punto_muestreo"),
        local_date(parse_int("ano"), parse_int("mes"), parse_int("dia")).alias("obs_date"),
        F.struct("source_file", "line_number", cells("h").alias("values"), cells("v").alias("flags")).alias("line"))
    ends = (lines.dropna(subset=["punto_muestreo", "obs_date"]).groupBy("punto_muestreo", "obs_date")
            .agg(F.count("*").alias("deliveries"), F.min("line").alias("first"), F.max("line").alias("last"))
            .where("deliveries > 1"))
    hours = F.inline(F.array(*[F.struct(
        F.lit(i).alias("hour"),
        F.col("first.values")[i].alias("first_value"), F.col("first.flags")[i].alias("first_flag"),
        F.col("last.values")[i].alias("last_value"), F.col("last.flags")[i].alias("last_flag"))
        for i in range(24)]))
    parsed = (ends.select("punto_muestreo", "obs_date", "deliveries", F.col("last.source_file").alias("last_source_file"), hours)
              .withColumns({c: parse_decimal(c) for c in ("first_value", "last_value")})
              .withColumns({c: clean_flag(c) for c in ("first_flag", "last_flag")}))
    before = _is_valid(F.col("first_value"), F.col("first_flag"))
    after = _is_valid(F.col("last_value"), F.col("last_flag"))
    same = F.col("first_value").eqNullSafe(F.col("last_value")) & F.col("first_flag").eqNullSafe(F.col("last_flag"))
    return parsed.where(~same).select(
        "punto_muestreo", "obs_date", "hour", "deliveries", "first_value", "first_flag", "last_value", "last_flag",
        "last_source_file", (F.col("last_value") - F.col("first_value")).alias("difference"),
        F.when(after & ~before, "gained").when(before & ~after, "lost").otherwise("none").alias("validity_change"))
