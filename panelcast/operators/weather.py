"""Hourly weather documents to typed UTC rows.

Each document holds parallel arrays.  They are parsed once with an explicit schema that
reads every element as text (one bad element must not null a whole array), checked for
shape, exploded with their position and cast element by element.  Overlapping fetches
resolve with one window on the hour: latest fetch, then larger doc id, then the first
element within a document.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.numbers import parse_json_number
from panelcast.functions.times import utc_hour_from_iso
from panelcast.operators.readings import DEFAULT_INGESTED_AT

WEATHER_VARIABLES = ["temperature_2m", "relative_humidity_2m", "precipitation", "pressure_msl",
                     "wind_speed_10m", "wind_direction_10m"]
WEATHER_COLUMNS = ["observed_at"] + WEATHER_VARIABLES + ["latitude", "longitude", "source",
                                                         "ingested_at"]
DEFAULT_SOURCE = "weather_api"

_TEXT_ARRAY = T.ArrayType(T.StringType())
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("hourly", T.StructType(
        [T.StructField("time", _TEXT_ARRAY)]
        + [T.StructField(v, _TEXT_ARRAY) for v in WEATHER_VARIABLES])),
])


def _parsed(payloads: DataFrame) -> DataFrame:
    return payloads.select(
        "doc_id", "fetched_at", "request_start", "request_end", "request_latitude",
        "request_longitude", F.from_json("payload", PAYLOAD_SCHEMA).alias("doc"))


def _rejection(doc: DataFrame) -> DataFrame:
    """Adds ``reason``: why a document contributes no rows (NULL when it is usable)."""
    start = F.try_to_date(F.col("request_start"), "yyyy-MM-dd")
    end = F.try_to_date(F.col("request_end"), "yyyy-MM-dd")
    hourly = F.col("doc.hourly")
    n = F.size(hourly["time"])
    missing_var = F.lit(False)
    unequal = F.lit(False)
    for v in WEATHER_VARIABLES:
        missing_var = missing_var | hourly[v].isNull()
        unequal = unequal | (F.size(hourly[v]) != n)
    reason = (F.when(end < start, "reversed_range")
              .when(F.col("doc").isNull(), "unparsable_payload")
              .when(F.col("doc.error").isNotNull() & hourly.isNull(), "error_document")
              .when(hourly.isNull() | hourly["time"].isNull(), "missing_time")
              .when(missing_var, "missing_variable")
              .when(unequal, "unequal_lengths"))
    return doc.withColumn("reason", reason)


def rejected_weather_documents(payloads: DataFrame) -> DataFrame:
    """Documents that contribute no rows, with doc_id and reason."""
    return _rejection(_parsed(payloads)).where(F.col("reason").isNotNull()).select(
        "doc_id", "reason")


def weather_elements(payloads: DataFrame) -> DataFrame:
    """One row per array element of every usable document, before hour deduplication."""
    docs = _rejection(_parsed(payloads)).where(F.col("reason").isNull())
    hourly = F.col("doc.hourly")
    zipped = F.arrays_zip(hourly["time"].alias("time"),
                          *[hourly[v].alias(v) for v in WEATHER_VARIABLES])
    exploded = docs.select(
        "doc_id", "fetched_at",
        F.coalesce(parse_json_number(F.col("doc.latitude")), F.col("request_latitude")).alias("latitude"),
        F.coalesce(parse_json_number(F.col("doc.longitude")), F.col("request_longitude")).alias("longitude"),
        F.posexplode(zipped).alias("pos", "e"))
    return exploded.select(
        "doc_id", "fetched_at", "pos",
        utc_hour_from_iso(F.col("e.time")).alias("observed_at"),
        *[parse_json_number(F.col("e")[v]).alias(v) for v in WEATHER_VARIABLES],
        "latitude", "longitude",
    ).where(F.col("observed_at").isNotNull())


def normalize_weather(payloads: DataFrame, ingested_at: datetime = DEFAULT_INGESTED_AT,
                      source: str = DEFAULT_SOURCE) -> DataFrame:
    """Typed hourly UTC weather, one row per observed_at."""
    elements = weather_elements(payloads)
    pick = Window.partitionBy("observed_at").orderBy(
        F.col("fetched_at").desc(), F.col("doc_id").desc(), F.col("pos").asc())
    return (elements.withColumn("_rank", F.row_number().over(pick)).where(F.col("_rank") == 1)
            .select("observed_at", *WEATHER_VARIABLES, "latitude", "longitude",
                    F.lit(source).alias("source"),
                    F.lit(ingested_at).cast("timestamp").alias("ingested_at")))
