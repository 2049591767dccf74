"""Monitoring jobs over the landed tables: air quality, wind, drift, outages, revisions, extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import explore as ex
from panelcast.operators import monitoring as mn
from panelcast.operators import readings as rd
from panelcast.plans import inputs
from panelcast.plans.marts import station_hourly_mart
from panelcast.session import cut_lineage, new_work_dir
from panelcast.sources import tables, writers


def annual_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each station kept the legal NO2 limits in each year."""
    return mn.annual_limit_report(inputs.readings(spark, data_dir))


def event_day_impact(spark: SparkSession, data_dir: str,
                     events: tuple[str, ...] = mn.HOLIDAYS) -> DataFrame:
    """NO2 on holidays or other event days against comparable normal days."""
    return mn.event_day_impact(inputs.readings(spark, data_dir), events)


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, weekly pattern and remainder of each station's daily NO2."""
    return mn.seasonal_decomposition(inputs.readings(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch without values, and whether data was missing or rejected."""
    rejected = rd.quarantine_cells(tables.day_records(spark, data_dir)).where("reason <> 'superseded'")
    return mn.sensor_outages(inputs.readings(spark, data_dir), rejected)


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published hour values and flags that later deliveries changed."""
    return mn.reading_revisions(tables.day_records(spark, data_dir))


def air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-level air quality of every station and hour over five pollutants."""
    return mn.air_quality_index(rd.readings_by_pollutant(tables.day_records(spark, data_dir), mn.POLLUTANTS))


def pollution_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """From where, and at which wind speeds, each station's NO2 arrives."""
    return mn.pollution_rose(station_hourly_mart(spark, data_dir))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that move away from the rest of the network month by month."""
    return mn.sensor_drift(inputs.readings(spark, data_dir))


def extract_readings(spark: SparkSession, data_dir: str, first: date = date(2024, 10, 1),
                     last: date = date(2024, 12, 31), station_ids: list[str] | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Readings of chosen stations and local dates, also written as one ordered CSV file per station."""
    lines = cut_lineage(ex.numbered_extract(inputs.readings(spark, data_dir), inputs.stations(spark, data_dir),
                                            first, last, station_ids))
    writers.write_csv_per_key(lines, output_dir or new_work_dir(spark, "extracts"), "station_id", "line")
    return lines
