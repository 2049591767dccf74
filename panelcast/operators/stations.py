"""Station catalogue normalization and its raw-catalogue checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numbers import parse_decimal, parse_decimal_comma, parse_int
from panelcast.functions.text import marker_to_bool, strip
from panelcast.functions.times import day_first_date
from panelcast.operators.readings import DEFAULT_INGESTED_AT

STATION_COLUMNS = ["station_id", "station_code", "station_name", "address", "station_type_code",
                   "station_type", "altitude_m", "longitude", "latitude", "opened_on",
                   "measures_no2", "ingested_at"]


def typed_catalogue_lines(catalogue: DataFrame, ingested_at: datetime = DEFAULT_INGESTED_AT,
                          ) -> DataFrame:
    """Every catalogue line renamed and typed, with its input position kept."""
    return catalogue.select(
        "source_file", "line_number",
        strip("codigo").alias("station_id"),
        parse_int("codigo_corto").alias("station_code"),
        strip("estacion").alias("station_name"),
        strip("direccion").alias("address"),
        strip("cod_tipo").alias("station_type_code"),
        strip("nom_tipo").alias("station_type"),
        parse_decimal("altitud").alias("altitude_m"),
        parse_decimal_comma("longitud").alias("longitude"),
        parse_decimal_comma("latitud").alias("latitude"),
        day_first_date(F.col("fecha_alta")).alias("opened_on"),
        marker_to_bool("no2").alias("measures_no2"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
    )


def normalize_stations(catalogue: DataFrame, ingested_at: datetime = DEFAULT_INGESTED_AT,
                       ) -> DataFrame:
    """One row per station id: the last usable catalogue line in input order, nulls included.

    Lines without an id or a name are dropped before choosing the last line.
    """
    lines = typed_catalogue_lines(catalogue, ingested_at).where(
        F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
    last = Window.partitionBy("station_id").orderBy(F.col("source_file").desc(),
                                                   F.col("line_number").desc())
    return (lines.withColumn("_rank", F.row_number().over(last)).where(F.col("_rank") == 1)
            .select(*STATION_COLUMNS))


def functional_dependency(catalogue: DataFrame) -> DataFrame:
    """Per trimmed station id: lines, distinct names and addresses, and whether both are <= 1."""
    keyed = catalogue.select(strip("codigo").alias("station_id"),
                             strip("estacion").alias("name"), strip("direccion").alias("address"))
    return (keyed.where(F.col("station_id").isNotNull())
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("name").alias("names"),
                 F.countDistinct("address").alias("addresses"))
            .withColumn("holds", (F.col("names") <= 1) & (F.col("addresses") <= 1)))
