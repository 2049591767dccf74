"""Exploratory and profiling jobs over the landed tables.

Each function takes a session and the folder holding the landed tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import explore as ex
from panelcast.operators import profiles as pf
from panelcast.operators import readings as rd
from panelcast.operators import stations as st
from panelcast.operators.marts import STATION_HOURLY_COLUMNS
from panelcast.plans import inputs
from panelcast.plans.marts import station_hourly_mart
from panelcast.sources import tables

WEATHER_NUMERIC = ["temperature_2m", "relative_humidity_2m", "precipitation", "pressure_msl",
                   "wind_speed_10m", "wind_direction_10m"]


def hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NO2 by local hour of day."""
    return ex.hour_profile(inputs.readings(spark, data_dir))


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NO2 by local date."""
    return ex.daily_profile(inputs.readings(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NO2 by weekday name, ranked highest first."""
    return ex.weekday_profile(inputs.readings(spark, data_dir))


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NO2 by local month number over all years."""
    return ex.month_profile(inputs.readings(spark, data_dir))


def peak_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NO2 for peak and off-peak hours on weekdays and weekends."""
    return ex.peak_weekend_profile(inputs.readings(spark, data_dir))


def station_month_profile(spark: SparkSession, data_dir: str,
                          names: list[str] | None = None) -> DataFrame:
    """Monthly means of chosen stations by name (all catalogued names by default)."""
    return ex.station_month_profile(inputs.readings(spark, data_dir),
                                    inputs.stations(spark, data_dir), names)


def city_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """City mean per local hour with the logged city temperature."""
    return ex.city_hourly_mean(inputs.readings(spark, data_dir),
                               tables.city_temperatures(spark, data_dir))


def station_geo_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station means with name, coordinates and altitude: the table behind a map."""
    return ex.station_geo_means(inputs.readings(spark, data_dir), inputs.stations(spark, data_dir))


def extreme_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two lowest and two highest station means."""
    return ex.extreme_stations(inputs.readings(spark, data_dir))


def top_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four worst hours of the day and two worst dates."""
    r = inputs.readings(spark, data_dir)
    return ex.top_periods(ex.hour_profile(r), ex.daily_profile(r))


def worst_missing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local date with the most missing legacy values."""
    return ex.worst_missing_day(inputs.legacy(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of NO2 and the six weather variables."""
    return ex.pairwise_correlation(station_hourly_mart(spark, data_dir),
                                   ["no2_ug_m3"] + WEATHER_NUMERIC)


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares lines: NO2 on temperature, station mean NO2 on latitude."""
    hourly = station_hourly_mart(spark, data_dir)
    geo = ex.station_geo_means(inputs.readings(spark, data_dir), inputs.stations(spark, data_dir))
    return (ex.least_squares(hourly, "no2_ug_m3", "temperature_2m", "temperature")
            .unionByName(ex.least_squares(geo, "mean_no2", "latitude", "latitude")))


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of numeric station-hourly columns."""
    cols = ["no2_ug_m3", "altitude_m"] + WEATHER_NUMERIC
    assert all(c in STATION_HOURLY_COLUMNS for c in cols)
    return ex.describe_columns(station_hourly_mart(spark, data_dir), cols)


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station correlation and slope of NO2 against temperature and wind."""
    return ex.weather_sensitivity(station_hourly_mart(spark, data_dir))


def approx_station_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th NO2 percentiles per station."""
    return ex.approx_station_quantiles(inputs.readings(spark, data_dir))


def legacy_long_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy melt keeping gaps, zero as missing, flags ignored, stamped at hh:30."""
    return inputs.legacy(spark, data_dir)


def enrich_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rows with city temperature and station attributes (two left joins)."""
    return ex.enrich_with_temperature(inputs.legacy(spark, data_dir),
                                      tables.city_temperatures(spark, data_dir),
                                      inputs.stations(spark, data_dir))


def impute_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy gaps filled with the day's mean over all stations."""
    return ex.impute_daily_mean(inputs.legacy(spark, data_dir))


def api_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled pollutant feed aligned with hourly weather on shared UTC hours."""
    return ex.api_weather_join(tables.air_api_hourly(spark, data_dir),
                               inputs.weather(spark, data_dir))


# Profiling of raw records -------------------------------------------------------------

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every raw day-record column."""
    return pf.null_profile(tables.day_records(spark, data_dir))


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values in every raw day-record column."""
    return pf.distinct_profile(tables.day_records(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct values per raw column."""
    return pf.approx_distinct_profile(tables.day_records(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned hour flags with their cell counts."""
    return pf.distinct_values(inputs.cells(spark, data_dir))


def filter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NO2 cells passing the validity filter."""
    return pf.filter_retention(inputs.cells(spark, data_dir))


def invalid_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid-flagged NO2 cells per hour of day."""
    return pf.invalid_by_hour(inputs.cells(spark, data_dir))


def invalid_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent invalid among valid-or-invalid cells per station and hour."""
    return pf.invalid_rate(inputs.cells(spark, data_dir))


def unreliable_stations(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Stations with an hour whose invalid rate exceeds the threshold."""
    return pf.unreliable_stations(pf.invalid_rate(inputs.cells(spark, data_dir)), threshold)


def bad_station_days(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """NO2 day records with more than ``limit`` invalid hours."""
    return rd.bad_station_days(tables.day_records(spark, data_dir), limit)


def functional_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the station id determines name and address in the raw catalogue."""
    return st.functional_dependency(tables.station_catalogue(spark, data_dir))


def network_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local date: stations reporting, readings, mean, valid and invalid cells."""
    return pf.network_daily_health(inputs.cells(spark, data_dir), inputs.readings(spark, data_dir))
