"""Reading landed tables and binding their columns by name."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import pin_utc

DAY_RECORDS = "aq_day_records"
STATION_CATALOGUE = "station_catalogue"
WEATHER_PAYLOADS = "weather_payloads"
CITY_TEMPERATURES = "city_temperatures"
AIR_API_HOURLY = "air_api_hourly"

# Columns a landed day-record table must carry: lineage, location, pollutant, sampling
# point, local date, then 24 value/flag pairs (h01/v01 is local hour 0).
DAY_RECORD_COLUMNS = (
    ["source_file", "line_number", "provincia", "municipio", "estacion", "magnitud",
     "punto_muestreo", "ano", "mes", "dia"]
    + [f"{kind}{i:02d}" for i in range(1, 25) for kind in ("h", "v")]
)
# Catalogue columns the station normalization uses.
CATALOGUE_COLUMNS = ["codigo", "codigo_corto", "estacion", "direccion", "cod_tipo", "nom_tipo",
                     "altitud", "longitud", "latitud", "fecha_alta", "no2"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def canonical_name(name: str) -> str:
    """Header as bound by name: trimmed and lower-cased, inner spaces as underscores."""
    return re.sub(r"\s+", "_", name.strip()).lower()


def bind_by_name(df: DataFrame) -> DataFrame:
    """Rename columns to their canonical names so rules bind by name, not position."""
    names = [canonical_name(c) for c in df.columns]
    if names == df.columns:
        return df
    return df.toDF(*names)


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    """Fail naming every required column that ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what}: missing required columns: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str,
               required: list[str] | None = None) -> DataFrame:
    """Scan one landed table with names bound canonically and required columns checked."""
    pin_utc(spark)
    df = bind_by_name(spark.read.parquet(table_path(data_dir, name)))
    if required:
        require_columns(df, required, name)
    return df


def day_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DAY_RECORDS, DAY_RECORD_COLUMNS)


def station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATION_CATALOGUE,
                      ["source_file", "line_number"] + CATALOGUE_COLUMNS)


def weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_PAYLOADS,
                      ["doc_id", "fetched_at", "request_start", "request_end",
                       "request_latitude", "request_longitude", "payload"])


def city_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CITY_TEMPERATURES, ["date", "hour", "temp"])


def air_api_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AIR_API_HOURLY,
                      ["time", "pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "ozone"])


def source_years(day_records_df: DataFrame) -> DataFrame:
    """Distinct resource years named by the file paths ('hourly_<year>/...')."""
    year = F.regexp_extract("source_file", r"^hourly_(\d{4})/", 1)
    return (day_records_df.select(year.alias("y")).where(F.col("y") != "")
            .distinct().select(F.col("y").cast("int").alias("year")))


def read_partitioned(spark: SparkSession, path: str, partition_col: str = "source_year",
                     years: list[int] | None = None) -> DataFrame:
    """A year-partitioned dataset with partition discovery; a year filter prunes folders.

    Fails when the dataset is absent.
    """
    pin_utc(spark)
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # missing folder: report it as the dataset being absent
        raise FileNotFoundError(f"no dataset under {path}") from exc
    return df if years is None else df.where(F.col(partition_col).isin(years))


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Append batches (months, years, horizons) by column name, keeping duplicates."""
    if not frames:
        raise ValueError("no batch to append")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
