"""Day-record operators: pollutant filter, hour unpivot, validity, DST and keep-last.

A landed day record is one sampling point, pollutant and local day with 24 value/flag
pairs.  Everything here is narrow (per line) except the keep-last deduplication, which
shuffles once on (station_id, observed_at).  The hourly key spreads evenly even when one
station holds a large share of all lines, because each key is one station-hour.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numbers import parse_decimal, parse_int
from panelcast.functions.text import clean_flag, station_id_from_point
from panelcast.functions.times import local_date, local_timestamp, local_to_utc

NO2_CODE = 8
# Fixed load time used when a caller does not pass one, so reruns are reproducible.
DEFAULT_INGESTED_AT = datetime(2025, 1, 6, 0, 0, tzinfo=timezone.utc)

READING_COLUMNS = ["station_id", "observed_at", "no2_ug_m3", "validity", "source_file",
                   "source_year", "ingested_at"]


def pollutant_lines(day_records: DataFrame, code: int = NO2_CODE) -> DataFrame:
    """Lines whose trimmed ``magnitud`` is numerically ``code`` ('8', '08', '8.0')."""
    return day_records.where(parse_decimal("magnitud") == F.lit(float(code)))


def _line_parts(lines: DataFrame) -> DataFrame:
    return lines.select(
        "*",
        station_id_from_point("punto_muestreo").alias("station_id"),
        parse_int("ano").alias("year"), parse_int("mes").alias("month"),
        parse_int("dia").alias("day"))


def _with_calendar(parts: DataFrame) -> DataFrame:
    """Add the local date and midnight, and the 24 UTC instants of the line's hour slots.

    A day whose two midnights are 24 hours apart has no clock change: its instants follow by
    addition.  On other days each hour converts alone (NULL in the spring gap).  Impossible
    dates give NULL throughout.
    """
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    hours = F.sequence(F.lit(0), F.lit(23))
    start = F.unix_timestamp(local_to_utc(F.col("local_midnight")))
    end = F.unix_timestamp(local_to_utc(F.col("local_midnight") + F.expr("INTERVAL 1 DAY")))
    instants = F.when(F.col("_end") - F.col("_start") == 24 * 3600, F.transform(
        hours, lambda h: F.timestamp_seconds(F.col("_start") + h * 3600))).otherwise(
        F.transform(hours, lambda h: local_to_utc(local_timestamp(y, m, d, h))))
    return (parts.withColumn("local_midnight", local_timestamp(y, m, d, F.lit(0)))
            .withColumns({"obs_date": F.to_date("local_midnight"), "_start": start, "_end": end})
            .withColumn("instants", instants).drop("_start", "_end"))


def _hour_slots() -> Column:
    slots = [
        F.struct(F.lit(i).alias("hour"), F.col(f"h{i + 1:02d}").alias("raw_value"),
                 F.col(f"v{i + 1:02d}").alias("raw_flag"),
                 F.col("instants")[i].alias("observed_at"))
        for i in range(24)
    ]
    return F.inline(F.array(*slots))


def hour_cells(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per line and hour slot (0-23) with parsed value, cleaned flag and times.

    Columns: source_file, line_number, hour, station_id, year, obs_date, local_midnight,
    observed_at, value, flag, and those of the line named in ``keep``.
    """
    base = _with_calendar(_line_parts(lines)).select(
        "source_file", "line_number", "station_id", "year", "obs_date", "local_midnight",
        *keep, _hour_slots())
    return base.select(
        "source_file", "line_number", "hour", "station_id", "year", "obs_date",
        "local_midnight", "observed_at",
        parse_decimal("raw_value").alias("value"),
        clean_flag("raw_flag").alias("flag"), *keep,
    )


def unpivot_hours(day_records: DataFrame) -> DataFrame:
    """NO2 cells before any validity filter: raw value as a number and the cleaned flag."""
    return hour_cells(pollutant_lines(day_records)).select(
        "source_file", "line_number", F.col("hour").cast("int").alias("hour"), "station_id",
        "obs_date", "value", "flag")


def _is_valid(cells: DataFrame) -> Column:
    return (F.col("flag") == "V") & (F.col("value") >= 0) & F.col("observed_at").isNotNull()


def _latest_first() -> Window:
    return Window.partitionBy("station_id", "observed_at").orderBy(
        F.col("source_file").desc(), F.col("line_number").desc())


def latest_valid_cells(day_records: DataFrame) -> DataFrame:
    """The winning valid cell of every (station_id, observed_at) with its input position.

    Filtering precedes deduplication: an invalid later cell never hides an earlier valid
    one.  Among valid cells of a key the last in input order wins.  Cells are dealt by key
    first: else Spark sorts those of a whole input split, 24 to a line, in each scan task.
    """
    cells = hour_cells(pollutant_lines(day_records))
    valid = cells.where(_is_valid(cells)).repartition("station_id", "observed_at")
    return (valid.withColumn("_rank", F.row_number().over(_latest_first()))
            .where(F.col("_rank") == 1).drop("_rank"))


def as_readings(cells: DataFrame, ingested_at: datetime = DEFAULT_INGESTED_AT) -> DataFrame:
    """Canonical reading columns of winning cells."""
    return cells.select(
        "station_id", "observed_at", F.col("value").alias("no2_ug_m3"),
        F.lit("V").alias("validity"), "source_file",
        F.col("year").cast("int").alias("source_year"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
    )


def normalize_readings(day_records: DataFrame, ingested_at: datetime = DEFAULT_INGESTED_AT,
                       ) -> DataFrame:
    """Valid hourly NO2 readings in UTC, one per (station_id, observed_at), with lineage."""
    return as_readings(latest_valid_cells(day_records), ingested_at)


def readings_by_pollutant(day_records: DataFrame, codes: dict[str, int]) -> DataFrame:
    """(station_id, observed_at, a column for each name in ``codes``): valid readings side by side.

    Every pollutant is normalized by itself, as NO2 is.  Readings without a station id are
    left out.  One shuffle by station-hour serves all pollutants.
    """
    code = parse_decimal("magnitud")
    lines = day_records.where(code.isin(*map(float, codes.values()))).withColumn("pollutant", code)
    cells = hour_cells(lines, "pollutant")
    valid = (cells.where(_is_valid(cells) & F.col("station_id").isNotNull())
             .select("station_id", "observed_at", "pollutant", "value", "source_file", "line_number")
             .repartition("station_id", "observed_at"))
    latest = Window.partitionBy("station_id", "observed_at", "pollutant").orderBy(
        F.col("source_file").desc(), F.col("line_number").desc())
    return (valid.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1)
            .groupBy("station_id", "observed_at")
            .agg(*[F.max(F.when(F.col("pollutant") == float(c), F.col("value"))).alias(name)
                   for name, c in codes.items()]))


def quarantine_cells(day_records: DataFrame) -> DataFrame:
    """Every NO2 cell that normalization drops or overrides, with the first reason found.

    Reasons in order: flag, value, negative, date, dst_gap, superseded.  The cells absent
    from this table are exactly the rows of :func:`normalize_readings`.
    """
    cells = hour_cells(pollutant_lines(day_records))
    reason = (F.when(F.col("flag").isNull() | (F.col("flag") != "V"), "flag")
              .when(F.col("value").isNull(), "value")
              .when(F.col("value") < 0, "negative")
              .when(F.col("obs_date").isNull(), "date")
              .when(F.col("observed_at").isNull(), "dst_gap"))
    tagged = cells.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull())
    superseded = (tagged.where(F.col("reason").isNull())
                  .withColumn("_rank", F.row_number().over(_latest_first()))
                  .where(F.col("_rank") > 1)
                  .withColumn("reason", F.lit("superseded")))
    cols = ["source_file", "line_number", F.col("hour").cast("int").alias("hour"), "station_id",
            "observed_at", "reason"]
    return rejected.select(*cols).unionByName(superseded.select(*cols))


def legacy_long_readings(day_records: DataFrame) -> DataFrame:
    """Legacy melt: NO2 lines with a possible date, 24 rows each, stamped at hh:30 local.

    Zero and non-numbers become NULL; flags are ignored, so invalid hours keep values and
    negatives stay.  Repeated lines stay repeated.
    """
    cells = hour_cells(pollutant_lines(day_records)).where(F.col("obs_date").isNotNull())
    time = F.col("local_midnight") + F.make_dt_interval(hours=F.col("hour"), mins=F.lit(30))
    return cells.select(
        "source_file", "line_number", "station_id", time.alias("time"),
        F.when(F.col("value") != 0, F.col("value")).alias("value"),
    )


def bad_station_days(day_records: DataFrame, limit: int = 3) -> DataFrame:
    """NO2 lines with more than ``limit`` hours flagged 'N' (counted per line, no shuffle)."""
    lines = pollutant_lines(day_records)
    flags = F.array(*[clean_flag(f"v{i:02d}") for i in range(1, 25)])
    invalid = F.size(F.filter(flags, lambda f: f == F.lit("N")))
    return lines.select(
        "source_file", "line_number",
        station_id_from_point("punto_muestreo").alias("station_id"),
        local_date(parse_int("ano"), parse_int("mes"), parse_int("dia")).alias("obs_date"),
        invalid.cast("int").alias("invalid_hours"),
    ).where(F.col("invalid_hours") > limit)
