"""Profiling of raw and unpivoted day records: nulls, cardinality, flags and retention.

Whole-table profiles run as a single aggregate with one expression per column, so a
wide table is scanned once; exact cardinality unpivots to (column, value) pairs whose
partial aggregation removes repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import percent_half_even
from panelcast.functions.times import utc_to_local


def _long(agg_row: DataFrame, columns: list[str], value_name: str, prefix: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{prefix}{i}").alias(value_name))
                      for i, c in enumerate(columns)])
    return agg_row.select(F.inline(pairs))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column, with the total row count on every row."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                               F.col("_rows").alias("rows"))
                      for i, c in enumerate(cols)])
    return row.select(F.inline(pairs))


def distinct_profile(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column, compared as stored."""
    cols = df.columns
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                      for c in cols])
    long = df.select(F.inline(pairs)).where(F.col("v").isNotNull())
    counted = (long.distinct()
               .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    # Columns without any non-null value still get a row (count 0).
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(counted, "column_name", "left")
            .select("column_name", F.coalesce("distinct_values", F.lit(0)).cast("long")
                    .alias("distinct_values")))


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column.

    Cells unpivot to (column, value) pairs and each column keeps one sketch, so the
    aggregation buffer stays one sketch wide however many columns the table has, and
    partial aggregation merges sketches before the shuffle.  ``rsd`` 0.01 keeps the
    estimate within a few percent of the exact count.
    """
    cols = df.columns
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                      for c in cols])
    est = (df.select(F.inline(pairs)).groupBy("column_name")
           .agg(F.approx_count_distinct("v", rsd).cast("double").alias("estimate")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(est, "column_name", "left").select(
        "column_name", F.coalesce("estimate", F.lit(0.0)).alias("estimate"))


def distinct_values(cells: DataFrame) -> DataFrame:
    """Cells per distinct cleaned flag (NULL is its own row)."""
    return cells.groupBy("flag").agg(F.count(F.lit(1)).alias("cells"))


def filter_retention(cells: DataFrame) -> DataFrame:
    """Share of cells that pass the validity filter (flag 'V', value >= 0)."""
    kept = (F.col("flag") == "V") & (F.col("value") >= 0)
    return (cells.agg(F.count(F.lit(1)).alias("cells"), F.count_if(kept).alias("kept"))
            .withColumn("percent", percent_half_even(F.col("kept"), F.col("cells"))))


def invalid_by_hour(cells: DataFrame) -> DataFrame:
    """Cells flagged 'N' per hour 0-23; hours without any give 0."""
    counts = cells.groupBy("hour").agg(F.count_if(F.col("flag") == "N").alias("invalid"))
    hours = cells.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return (hours.join(F.broadcast(counts), "hour", "left")
            .select("hour", F.coalesce("invalid", F.lit(0)).cast("long").alias("invalid")))


def invalid_rate(cells: DataFrame) -> DataFrame:
    """Percent of 'N' among 'V' or 'N' cells per station and hour of day."""
    agg = cells.groupBy("station_id", "hour").agg(
        F.count_if(F.col("flag") == "N").alias("n_invalid"),
        F.count_if(F.col("flag") == "V").alias("n_valid"))
    pct = percent_half_even(F.col("n_invalid"), F.col("n_invalid") + F.col("n_valid"))
    return agg.withColumn("percent", pct)


def unreliable_stations(rates: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Stations whose worst hour has an invalid rate strictly above ``threshold``."""
    return (rates.groupBy("station_id")
            .agg(F.max("percent").alias("max_percent"),
                 F.count_if(F.col("percent") > threshold).alias("hours_above"))
            .where(F.col("max_percent") > threshold))


def network_daily_health(cells: DataFrame, readings: DataFrame) -> DataFrame:
    """Per local date: reporting stations, readings and mean, plus valid and invalid cells."""
    by_reading = (readings
                  .select("station_id", "no2_ug_m3",
                          F.to_date(utc_to_local(F.col("observed_at"))).alias("obs_date"))
                  .groupBy("obs_date")
                  .agg(F.countDistinct("station_id").alias("stations"),
                       F.count(F.lit(1)).alias("readings"),
                       F.avg("no2_ug_m3").alias("mean_no2")))
    by_cell = (cells.where(F.col("obs_date").isNotNull()).groupBy("obs_date")
               .agg(F.count_if(F.col("flag") == "V").alias("valid_cells"),
                    F.count_if(F.col("flag") == "N").alias("invalid_cells")))
    joined = by_reading.join(by_cell, "obs_date", "full")
    return joined.select(
        "obs_date",
        F.coalesce("stations", F.lit(0)).cast("long").alias("stations"),
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        "mean_no2",
        F.coalesce("valid_cells", F.lit(0)).cast("long").alias("valid_cells"),
        F.coalesce("invalid_cells", F.lit(0)).cast("long").alias("invalid_cells"))
