"""Small inputs built by the tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.sources.tables import DAY_RECORD_COLUMNS

DAY_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c == "line_number" else T.StringType())
    for c in DAY_RECORD_COLUMNS])


def day_record(source_file: str, line: int, date: tuple[str, str, str], values=None, flags=None,
               point: str = "28079004_8_8", magnitud: str = "8") -> dict:
    values = values or [str(10 + i) for i in range(24)]
    flags = flags or ["V"] * 24
    row = {"source_file": source_file, "line_number": line, "provincia": "28",
           "municipio": "079", "estacion": "004", "magnitud": magnitud, "punto_muestreo": point,
           "ano": date[0], "mes": date[1], "dia": date[2]}
    for i in range(24):
        row[f"h{i + 1:02d}"] = values[i]
        row[f"v{i + 1:02d}"] = flags[i]
    return row


def day_records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in DAY_RECORD_COLUMNS) for r in rows],
                                 DAY_SCHEMA)


def ramp_panel(spark: SparkSession, hours: int, missing: tuple[int, ...] = (),
               start: datetime = datetime(2024, 1, 1)) -> DataFrame:
    """One station, hourly from ``start`` (UTC), value equal to the hour index."""
    rows = [("S1", start + timedelta(hours=i), None if i in missing else float(i), "urban",
             650.0, -3.7, 40.4) for i in range(hours)]
    return spark.createDataFrame(rows, "station_id string, prediction_created_at timestamp, "
                                       "no2_ug_m3 double, station_type string, altitude_m double, "
                                       "station_longitude double, station_latitude double")
