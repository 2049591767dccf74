"""Data-quality checks.  A check returns its offending rows; no rows means it passes.

Counting checks over a layer are folded into one aggregate pass per layer, so a suite of
tests costs one scan per table plus one shuffle per grain test.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.numbers import numeric_code, parse_int
from panelcast.functions.text import strip

STATION_REQUIRED = ["station_id", "station_code", "station_name", "station_type", "altitude_m",
                    "longitude", "latitude", "opened_on", "measures_no2"]


def null_cells(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per (key, column_name) where that column is NULL (narrow, no shuffle)."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(F.col(key), F.explode(F.array_compact(flags)).alias("column_name")))


def check_unique_grain(day_records: DataFrame) -> DataFrame:
    """Day-record grains (sampling point, pollutant, local date) held by more than one line."""
    grain = day_records.select(
        strip("punto_muestreo").alias("punto_muestreo"),
        numeric_code("magnitud").alias("magnitud"),
        parse_int("ano").alias("year"), parse_int("mes").alias("month"),
        parse_int("dia").alias("day"), "source_file")
    keys = ["punto_muestreo", "magnitud", "year", "month", "day"]
    return (grain.where(F.col("magnitud").isNotNull() & F.col("year").isNotNull()
                        & F.col("month").isNotNull() & F.col("day").isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("source_file").alias("files"))
            .where(F.col("row_count") > 1))


def check_non_negative(cells: DataFrame) -> DataFrame:
    """Cells whose numeric value is below zero, whatever the flag."""
    return cells.where(F.col("value") < 0).select("source_file", "line_number", "hour",
                                                  "station_id", "value")


def check_station_relationship(staged_readings: DataFrame, staged_stations: DataFrame,
                               ) -> DataFrame:
    """Reading station ids without a staged NO2 station, with count and time span.

    Readings are reduced to one row per station before the anti join, so the join
    touches only station-sized inputs.
    """
    per_station = (staged_readings.where(F.col("station_id").isNotNull())
                   .groupBy("station_id")
                   .agg(F.count(F.lit(1)).alias("readings"),
                        F.min("observed_at").alias("first_observed_at"),
                        F.max("observed_at").alias("last_observed_at")))
    return per_station.join(staged_stations.select("station_id"), "station_id", "left_anti")


def check_freshness(loads: dict[str, DataFrame], as_of: datetime,
                    warn_after_days: int = 14, error_after_days: int = 45) -> DataFrame:
    """Age of the newest ``ingested_at`` of each table against ``as_of``."""
    frames = []
    for name, df in loads.items():
        frames.append(df.agg(F.max("ingested_at").alias("max_loaded_at"))
                      .select(F.lit(name).alias("table_name"), "max_loaded_at"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    age = (F.lit(as_of).cast("timestamp").cast("double")
           - F.col("max_loaded_at").cast("double")) / F.lit(3600.0)
    status = (F.when(F.col("max_loaded_at").isNull(), "error")
              .when(F.col("age_hours") > error_after_days * 24.0, "error")
              .when(F.col("age_hours") > warn_after_days * 24.0, "warn")
              .otherwise("pass"))
    return out.withColumn("age_hours", age).withColumn("status", status)


def contract_mismatches(spark: SparkSession, table_name: str, df: DataFrame,
                        declared: T.StructType) -> list[tuple]:
    """Schema comparison of one table against its declaration (driver-side metadata only)."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    expected = {f.name: f.dataType.simpleString() for f in declared.fields}
    rows = []
    for name, typ in expected.items():
        if name not in actual:
            rows.append((table_name, name, "missing", typ, None))
        elif actual[name] != typ:
            rows.append((table_name, name, "type", typ, actual[name]))
    for name, typ in actual.items():
        if name not in expected:
            rows.append((table_name, name, "extra", None, typ))
    return rows


CONTRACT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("issue", T.StringType()), T.StructField("expected_type", T.StringType()),
    T.StructField("actual_type", T.StringType())])


def check_contract(spark: SparkSession, tables: dict[str, tuple[DataFrame, T.StructType]],
                   ) -> DataFrame:
    """One row per missing, extra or mistyped column over several tables."""
    rows = []
    for name, (df, declared) in tables.items():
        rows.extend(contract_mismatches(spark, name, df, declared))
    return spark.createDataFrame(rows, CONTRACT_SCHEMA)


def assert_contract(table_name: str, df: DataFrame, declared: T.StructType) -> None:
    """Raise before writing when ``df`` does not match its declared schema."""
    problems = contract_mismatches(df.sparkSession, table_name, df, declared)
    if problems:
        raise ValueError(f"{table_name}: schema does not match its declaration: {problems}")


TEST_RESULT_SCHEMA = T.StructType([
    T.StructField("test_name", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("layer", T.StringType()), T.StructField("columns", T.StringType()),
    T.StructField("failures", T.LongType()), T.StructField("status", T.StringType())])


def _result(kind: str, layer: str, columns: list[str], failures) -> DataFrame:
    cols = ",".join(columns)
    return failures.select(
        F.lit(f"{kind}:{layer}:{cols}").alias("test_name"), F.lit(kind).alias("kind"),
        F.lit(layer).alias("layer"), F.lit(cols).alias("columns"),
        F.col("failures").cast("long").alias("failures"))


def layer_tests(layer: str, df: DataFrame, not_null: list[str], non_negative: list[str],
                grain: list[str] | None) -> list[DataFrame]:
    """Declared tests of one layer: all NULL and negative counts in one aggregate pass
    (exploded into one row per test), plus one grouped count for the grain."""
    checks = ([("not_null", c, F.col(c).isNull()) for c in not_null]
              + [("non_negative", c, F.col(c) < 0) for c in non_negative])
    results = []
    if checks:
        counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
        rows = F.array(*[
            F.struct(F.lit(f"{kind}:{layer}:{c}").alias("test_name"), F.lit(kind).alias("kind"),
                     F.lit(layer).alias("layer"), F.lit(c).alias("columns"),
                     F.col(f"c{i}").cast("long").alias("failures"))
            for i, (kind, c, _) in enumerate(checks)])
        results.append(counts.select(F.inline(rows)))
    if grain:
        dup = (df.groupBy(*grain).count().where(F.col("count") > 1)
               .agg(F.count(F.lit(1)).alias("failures")))
        results.append(_result("unique", layer, grain, dup))
    return results


def run_declared_tests(layers: dict[str, DataFrame]) -> DataFrame:
    """Every declared test over the staged and mart layers, one row per test.

    ``layers`` holds stg_readings, stg_stations, stg_weather, station_hourly, fact and
    station_daily.
    """
    r, s, w = layers["stg_readings"], layers["stg_stations"], layers["stg_weather"]
    hourly, fact, daily = layers["station_hourly"], layers["fact"], layers["station_daily"]
    parts: list[DataFrame] = []
    parts += layer_tests("stg_readings", r, ["station_id", "observed_at", "no2_ug_m3", "source_year"],
                         ["no2_ug_m3"], ["station_id", "observed_at"])
    parts += layer_tests("stg_stations", s, ["station_id", "station_name"], [], ["station_id"])
    parts += layer_tests("stg_weather", w, ["observed_at"], [], ["observed_at"])
    parts += layer_tests("station_hourly", hourly, ["station_id", "observed_at", "no2_ug_m3"],
                         ["no2_ug_m3"], ["station_id", "observed_at"])
    parts += layer_tests("fact", fact, ["station_id", "observed_at", "no2_ug_m3"],
                         ["no2_ug_m3"], ["station_id", "observed_at"])
    parts += layer_tests("station_daily", daily,
                         ["station_id", "station_name", "observed_date", "observed_hours",
                          "avg_no2_ug_m3", "min_no2_ug_m3", "max_no2_ug_m3"],
                         ["avg_no2_ug_m3", "min_no2_ug_m3", "max_no2_ug_m3"], None)
    # Like a relationship test in SQL, every orphaned child row counts.
    orphans = check_station_relationship(r, s).agg(
        F.coalesce(F.sum("readings"), F.lit(0)).alias("failures"))
    parts.append(_result("relationship", "stg_readings", ["station_id"], orphans))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
