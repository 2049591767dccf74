"""Gap-free hourly panel per station.

Readings are first collapsed to one value per station-hour, so a station's panel holds at
most one row per hour of its span, however many analysers or copies fed it.  That bounds
every per-station group that follows by the time span, not by data volume.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


PANEL_COLUMNS = ["station_id", "prediction_created_at", "no2_ug_m3", "station_type",
                 "altitude_m", "station_longitude", "station_latitude"]


def collapse_duplicates(readings: DataFrame) -> DataFrame:
    """Drop incomplete readings and average repeats of one station and time."""
    return (readings.where(F.col("station_id").isNotNull() & F.col("observed_at").isNotNull()
                           & F.col("no2_ug_m3").isNotNull())
            .groupBy("station_id", F.col("observed_at").alias("prediction_created_at"))
            .agg(F.avg("no2_ug_m3").alias("no2_ug_m3")))


HOUR_MICROS = 3_600_000_000


def _hours_between(readings: pa.Table) -> pa.Table:
    """The hour grid of one station: a reading's value on its hour, null on hours without one."""
    readings = readings.sort_by("prediction_created_at")
    times = readings["prediction_created_at"].cast(pa.timestamp("us", "UTC")).cast("int64").to_numpy()
    hour, beside = np.divmod(times - times[0], HOUR_MICROS)
    source = np.full(hour[-1] + 1, -1)
    source[hour[beside == 0]] = np.flatnonzero(beside == 0)
    grid = pa.array(times[0] + HOUR_MICROS * np.arange(len(source))).cast(pa.timestamp("us", "UTC"))
    return pa.table({"station_id": readings["station_id"].take(pa.array(np.zeros(len(source), int))),
                     "prediction_created_at": grid,
                     "no2_ug_m3": readings["no2_ug_m3"].take(pa.array(source, mask=source < 0))})


def fill_hour_gaps(collapsed: DataFrame) -> DataFrame:
    """Every hour from each station's first to last reading, stepping from the first.

    One shuffle on ``station_id``; no spine table and no join.  A reading off the grid marks
    the span but holds no grid hour.
    """
    rows = collapsed.select("station_id", "prediction_created_at", "no2_ug_m3")
    return rows.groupBy("station_id").applyInArrow(_hours_between, rows.schema)


def attach_station_metadata(grid: DataFrame, stations: DataFrame) -> DataFrame:
    """Many-to-one left join of station attributes; a missing type reads 'unknown'."""
    dim = stations.select("station_id", "station_type", "altitude_m",
                          F.col("longitude").alias("station_longitude"),
                          F.col("latitude").alias("station_latitude"))
    return (grid.join(dim, "station_id", "left")
            .withColumn("station_type", F.coalesce("station_type", F.lit("unknown"))))


def hourly_panel(readings: DataFrame, stations: DataFrame, check_empty: bool = True) -> DataFrame:
    """Gap rows stay NULL; fails when no reading remains."""
    collapsed = collapse_duplicates(readings)
    if check_empty and collapsed.isEmpty():
        raise ValueError("hourly panel: no complete reading to build a panel from")
    return attach_station_metadata(fill_hour_gaps(collapsed), stations).select(*PANEL_COLUMNS)
