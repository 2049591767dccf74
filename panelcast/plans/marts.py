"""Mart jobs: staging views, station-hourly, fact and daily marts, and their data tests."""

from __future__ import annotations

import logging
import os
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast import schemas
from panelcast.operators import marts as mt
from panelcast.operators import quality as qc
from panelcast.operators.readings import DEFAULT_INGESTED_AT
from panelcast.plans import ingest, inputs
from panelcast.session import new_work_dir
from panelcast.sources import tables, writers
from panelcast.sources.writers import read_snapshot, write_snapshot

log = logging.getLogger(__name__)


def stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings without the validity flag."""
    return mt.stage_readings(inputs.readings(spark, data_dir))


def stage_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that measure NO2."""
    return mt.stage_stations(inputs.stations(spark, data_dir))


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hourly weather."""
    return mt.stage_weather(inputs.weather(spark, data_dir))


def station_hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings joined to staged NO2 stations and same-hour weather."""
    return mt.station_hourly(stage_readings(spark, data_dir), stage_stations(spark, data_dir),
                             stage_weather(spark, data_dir))


def fact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NO2 observations with station attributes, no weather."""
    return mt.fact_observations(stage_readings(spark, data_dir), stage_stations(spark, data_dir))


def station_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly network summary per station type: reporting stations, NO2 spread, coverage."""
    stations = stage_stations(spark, data_dir)
    return mt.station_type_hourly(mt.fact_observations(stage_readings(spark, data_dir), stations),
                                  stations)


def station_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, mean, minimum and maximum per station and UTC day."""
    return mt.station_daily(fact_observations(spark, data_dir))


def materialize_layers(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Save the staging and mart tables under ``out_dir`` and register them as temp views.

    Each table is written once and read back, so the marts and the data tests scan files
    instead of normalizing the raw day records again for every consumer.
    """
    readings = write_snapshot(mt.stage_readings(inputs.readings(spark, data_dir)),
                              os.path.join(out_dir, "stg_readings"))
    stations = write_snapshot(mt.stage_stations(inputs.stations(spark, data_dir)),
                              os.path.join(out_dir, "stg_stations"))
    weather = write_snapshot(mt.stage_weather(inputs.weather(spark, data_dir)),
                             os.path.join(out_dir, "stg_weather"))
    readings.createOrReplaceTempView("stg_readings")
    stations.createOrReplaceTempView("stg_stations")
    weather.createOrReplaceTempView("stg_weather")
    hourly = write_snapshot(mt.station_hourly(readings, stations, weather),
                            os.path.join(out_dir, "station_hourly"))
    fact = write_snapshot(mt.fact_observations(readings, stations),
                          os.path.join(out_dir, "fact_observations"))
    daily = write_snapshot(mt.station_daily(fact), os.path.join(out_dir, "station_daily"))
    for name, df in (("station_hourly", hourly), ("fact_observations", fact),
                     ("station_daily", daily)):
        df.createOrReplaceTempView(name)
    return {"stg_readings": readings, "stg_stations": stations, "stg_weather": weather,
            "station_hourly": hourly, "fact": fact, "station_daily": daily}


def build_marts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build every layer, run the declared tests, report failures, return the daily mart.

    Test results are saved beside the marts; a failing test is logged and does not
    change the returned rows.
    """
    out_dir = out_dir or new_work_dir(spark, "marts")
    layers = materialize_layers(spark, data_dir, out_dir)
    results = write_snapshot(qc.run_declared_tests(layers), os.path.join(out_dir, "data_tests"))
    # At most a few dozen rows: one per declared test.
    for row in results.where("status = 'fail'").collect():
        log.warning("data test failed: %s (%d offending rows)", row.test_name, row.failures)
    return layers["station_daily"]


def refresh(spark: SparkSession, readings_dir: str, stations: DataFrame, weather: DataFrame,
            marts_dir: str) -> DataFrame:
    """Bring the saved marts up to date with the keyed readings table; return the daily mart.

    Only partitions of the readings that changed since the last build are read, and only
    the same months of the marts are replaced; without changes nothing is written.  New
    station or weather data calls for a build in a fresh folder.
    """
    built_from = os.path.join(marts_dir, "built_from")
    last = read_snapshot(spark, built_from, T.StructType([T.StructField("readings_commit", T.LongType())])).first()
    number, _ = writers.table_parts(spark, readings_dir)
    changed = writers.changed_parts(spark, readings_dir, last[0] if last else 0)
    if changed:
        readings, staged = mt.stage_readings(writers.read_parts(spark, readings_dir, changed)), mt.stage_stations(stations)
        fact = mt.fact_observations(readings, staged)
        for name, mart, time in (
                ("station_hourly", mt.station_hourly(readings, staged, mt.stage_weather(weather)), "observed_at"),
                ("fact_observations", fact, "observed_at"), ("station_daily", mt.station_daily(fact), "observed_date")):
            writers.merge_parts(mart, os.path.join(marts_dir, name), f"date_format({time}, 'yyyy-MM')")
        write_snapshot(spark.createDataFrame([(number,)], "readings_commit long"), built_from)
    return read_snapshot(spark, os.path.join(marts_dir, "station_daily"), schemas.STATION_DAILY_SCHEMA)


def _corrected_days(spark: SparkSession, readings_dir: str, since: int) -> DataFrame:
    """(station_id, observed_date) with a reading that was added or has another value since a commit."""
    changed = writers.changed_parts(spark, readings_dir, since)
    old_parts = {p: v for p, v in writers.table_parts(spark, readings_dir, since)[1].items() if p in changed}
    value = ["station_id", "observed_at", "no2_ug_m3"]
    if not changed:
        return spark.createDataFrame([], "station_id string, observed_date timestamp")
    now = writers.read_parts(spark, readings_dir, changed).select(*value)
    if old_parts:
        now = now.exceptAll(writers.read_parts(spark, readings_dir, old_parts).select(*value))
    return now.select("station_id", F.date_trunc("day", "observed_at").alias("observed_date")).distinct()


def refresh_marts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Build the marts, merge the republished readings, refresh, and tell how each day changed.

    ``change`` is 'new' for a day the first build lacked, 'changed' if one of its readings was
    added or has another value, else 'same'.
    """
    work_dir = work_dir or new_work_dir(spark, "refreshed-marts")
    readings_dir, marts_dir = os.path.join(work_dir, "readings"), os.path.join(work_dir, "marts")
    stations, weather = inputs.stations(spark, data_dir), inputs.weather(spark, data_dir)
    first, corrections = ingest.readings_deliveries(spark, data_dir)
    partition = schemas.PARTITIONS["readings"]
    writers.merge_parts(first, readings_dir, partition)
    before = refresh(spark, readings_dir, stations, weather, marts_dir)
    since, _ = writers.table_parts(spark, readings_dir)
    writers.upsert_snapshot(corrections, readings_dir, schemas.KEYS["readings"], partition)
    after = refresh(spark, readings_dir, stations, weather, marts_dir).alias("after")

    known = before.select("station_id", "station_name", "observed_date", F.lit(True).alias("known")).alias("before")
    same_day = reduce(lambda a, b: a & b, (
        F.col(f"after.{c}").eqNullSafe(F.col(f"before.{c}")) for c in ("station_id", "station_name", "observed_date")))
    corrected = _corrected_days(spark, readings_dir, since).withColumn("corrected", F.lit(True))
    change = F.when(F.col("known").isNull(), "new").when(F.col("corrected"), "changed").otherwise("same")
    return (after.join(known, same_day, "left").select("after.*", "known")
            .join(corrected, ["station_id", "observed_date"], "left")
            .select(*mt.DAILY_COLUMNS, change.alias("change")))


def run_data_tests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every declared data test over freshly built layers, one row per test."""
    out_dir = out_dir or new_work_dir(spark, "data-tests")
    return qc.run_declared_tests(materialize_layers(spark, data_dir, out_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells of the required station columns."""
    return qc.null_cells(inputs.stations(spark, data_dir), "station_id", qc.STATION_REQUIRED)


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-record grains delivered more than once."""
    return qc.check_unique_grain(tables.day_records(spark, data_dir))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """NO2 cells with a value below zero."""
    return qc.check_non_negative(inputs.cells(spark, data_dir))


def check_station_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged readings whose station is not a staged NO2 station."""
    return qc.check_station_relationship(stage_readings(spark, data_dir),
                                         stage_stations(spark, data_dir))


def check_freshness(spark: SparkSession, data_dir: str,
                    readings_ingested_at: datetime = DEFAULT_INGESTED_AT,
                    weather_ingested_at: datetime = DEFAULT_INGESTED_AT,
                    as_of: datetime | None = None) -> DataFrame:
    """Age of the newest load of readings and weather against ``as_of``."""
    as_of = as_of or DEFAULT_INGESTED_AT + timedelta(days=20)
    return qc.check_freshness({
        "readings": inputs.readings(spark, data_dir, readings_ingested_at),
        "weather": inputs.weather(spark, data_dir, weather_ingested_at),
    }, as_of)


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column and type mismatches of the normalized tables against their declarations."""
    return qc.check_contract(spark, {
        "readings": (inputs.readings(spark, data_dir), schemas.READINGS_SCHEMA),
        "stations": (inputs.stations(spark, data_dir), schemas.STATIONS_SCHEMA),
        "weather": (inputs.weather(spark, data_dir), schemas.WEATHER_SCHEMA),
    })
