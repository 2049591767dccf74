"""Normalized inputs shared by the jobs, built from a folder of landed tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import readings as rd
from panelcast.operators import stations as st
from panelcast.operators import weather as wx
from panelcast.sources import tables


def readings(spark: SparkSession, data_dir: str,
             ingested_at: datetime = rd.DEFAULT_INGESTED_AT) -> DataFrame:
    return rd.normalize_readings(tables.day_records(spark, data_dir), ingested_at)


def stations(spark: SparkSession, data_dir: str,
             ingested_at: datetime = rd.DEFAULT_INGESTED_AT) -> DataFrame:
    return st.normalize_stations(tables.station_catalogue(spark, data_dir), ingested_at)


def weather(spark: SparkSession, data_dir: str, ingested_at: datetime = rd.DEFAULT_INGESTED_AT,
            source: str = wx.DEFAULT_SOURCE) -> DataFrame:
    return wx.normalize_weather(tables.weather_payloads(spark, data_dir), ingested_at, source)


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.unpivot_hours(tables.day_records(spark, data_dir))


def legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.legacy_long_readings(tables.day_records(spark, data_dir))
