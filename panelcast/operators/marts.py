"""Layered station marts: staging views, the station-hourly table, the fact and the daily mart.

Joins are many-to-one against dimensions keyed by station or by hour, both bounded in
size (stations in the network; hours in the time span), so they broadcast after a size
check and the large readings side never shuffles for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.weather import WEATHER_VARIABLES

STAGE_READING_COLUMNS = ["station_id", "observed_at", "no2_ug_m3", "source_file", "source_year",
                         "ingested_at"]
STATION_ATTRIBUTES = ["station_name", "station_type", "altitude_m", "station_longitude",
                      "station_latitude"]
STATION_HOURLY_COLUMNS = (["station_id", "observed_at", "no2_ug_m3"] + STATION_ATTRIBUTES
                          + WEATHER_VARIABLES + ["source_year", "ingested_at"])
FACT_COLUMNS = ["station_id", "observed_at", "no2_ug_m3"] + STATION_ATTRIBUTES + ["source_year"]
DAILY_COLUMNS = ["station_id", "station_name", "observed_date", "observed_hours",
                 "avg_no2_ug_m3", "min_no2_ug_m3", "max_no2_ug_m3"]


def stage_readings(readings: DataFrame) -> DataFrame:
    """Valid readings only, without the validity flag."""
    return readings.where(F.col("validity") == "V").select(*STAGE_READING_COLUMNS)


def stage_stations(stations: DataFrame) -> DataFrame:
    """Stations that measure NO2."""
    return stations.where(F.col("measures_no2"))


def stage_weather(weather: DataFrame) -> DataFrame:
    """Typed projection of hourly weather."""
    return weather.select("observed_at", *WEATHER_VARIABLES, "latitude", "longitude", "source",
                          "ingested_at")


def _station_dimension(staged_stations: DataFrame) -> DataFrame:
    return staged_stations.select(
        "station_id", "station_name", "station_type", "altitude_m",
        F.col("longitude").alias("station_longitude"), F.col("latitude").alias("station_latitude"))


def fact_observations(staged_readings: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """Readings of staged NO2 stations with five station attributes.

    Built without the weather join: weather is a left join on a unique hour, so it can
    neither add nor remove rows, and Spark would not prune the join by itself.
    """
    dim = _station_dimension(staged_stations)
    return staged_readings.join(dim, "station_id", "inner").select(*FACT_COLUMNS)


def station_hourly(staged_readings: DataFrame, staged_stations: DataFrame,
                   staged_weather: DataFrame) -> DataFrame:
    """Readings joined to their NO2 station (inner) and the same-hour weather (left)."""
    dim = _station_dimension(staged_stations)
    weather = staged_weather.select("observed_at", *WEATHER_VARIABLES)
    return (staged_readings.join(dim, "station_id", "inner")
            .join(weather, "observed_at", "left")
            .select(*STATION_HOURLY_COLUMNS))


def station_type_hourly(fact: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """Per UTC hour and station type: stations reporting, NO2 mean, sample deviation,
    extremes, and coverage as a percentage of the type's NO2 stations.

    A grouped aggregate combined map-side (the fact table holds one row per station and
    hour), joined to per-type station counts; a NULL type is a group of its own.
    """
    totals = staged_stations.groupBy(F.col("station_type").alias("_type")).agg(
        F.count(F.lit(1)).alias("_stations"))
    v = F.col("no2_ug_m3")
    agg = fact.groupBy("observed_at", "station_type").agg(
        F.count(F.lit(1)).alias("stations_reporting"), F.avg(v).alias("mean_no2_ug_m3"),
        F.stddev_samp(v).alias("std_no2_ug_m3"), F.min(v).alias("min_no2_ug_m3"),
        F.max(v).alias("max_no2_ug_m3"))
    joined = agg.join(totals,
                      agg["station_type"].eqNullSafe(F.col("_type")), "left")
    return joined.select(
        "observed_at", "station_type", F.col("stations_reporting").cast("long"),
        "mean_no2_ug_m3", "std_no2_ug_m3", "min_no2_ug_m3", "max_no2_ug_m3",
        (F.lit(100.0) * F.col("stations_reporting") / F.col("_stations")).alias("coverage_pct"))


def station_daily(fact: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum per station, name and UTC day (as a timestamp)."""
    day = F.date_trunc("day", F.col("observed_at")).alias("observed_date")
    return (fact.groupBy("station_id", "station_name", day)
            .agg(F.count(F.lit(1)).alias("observed_hours"),
                 F.avg("no2_ug_m3").alias("avg_no2_ug_m3"),
                 F.min("no2_ug_m3").alias("min_no2_ug_m3"),
                 F.max("no2_ug_m3").alias("max_no2_ug_m3")))
