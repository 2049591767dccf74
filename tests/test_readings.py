"""Day-record normalization: DST days, validity, keep-last order and column checks."""

from __future__ import annotations

from datetime import datetime

import pytest

from fixtures import day_record, day_records
from panelcast.operators import readings as rd
from panelcast.sources.tables import bind_by_name, require_columns, DAY_RECORD_COLUMNS


def test_spring_day_has_23_hours_starting_previous_utc_day(spark):
    df = day_records(spark, [day_record("hourly_2018/a.csv", 2, ("2018", "03", "25"))])
    rows = rd.normalize_readings(df).orderBy("observed_at").collect()
    assert len(rows) == 23
    assert rows[0].observed_at == datetime(2018, 3, 24, 23, 0)
    assert len({r.observed_at for r in rows}) == 23


def test_autumn_day_reads_repeated_hour_as_standard_time(spark):
    df = day_records(spark, [day_record("hourly_2018/a.csv", 2, ("2018", "10", "28"))])
    rows = {r.observed_at: r.no2_ug_m3 for r in rd.normalize_readings(df).collect()}
    assert len(rows) == 24
    assert rows[datetime(2018, 10, 28, 1, 0)] == 12.0  # H03, local 02:00 standard time
    assert datetime(2018, 10, 28, 0, 0) not in rows


def test_filtering_precedes_keep_last(spark):
    base = ("2024", "1", "15")
    first = day_record("hourly_2024/m01.csv", 2, base, values=["1"] * 24)
    second = day_record("hourly_2024/m01.csv", 3, base, values=["2"] * 24)
    third = day_record("hourly_2024/m01.csv", 4, base, values=["3"] * 24, flags=["N"] * 24)
    rows = rd.normalize_readings(day_records(spark, [third, first, second])).collect()
    assert len(rows) == 24 and {r.no2_ug_m3 for r in rows} == {2.0}


def test_junk_values_and_padded_flags(spark):
    values = ["0", "-1", "x", "NaN", "12,5", "1d", "", None] + ["5"] * 16
    flags = [" v "] + ["V"] * 7 + ["N"] * 16
    df = day_records(spark, [day_record("hourly_2024/a.csv", 2, ("2024", "02", "01"),
                                        values=values, flags=flags)])
    rows = rd.normalize_readings(df).collect()
    assert [r.no2_ug_m3 for r in rows] == [0.0]


def test_pollutant_code_spellings_and_impossible_dates(spark):
    rows = [day_record("hourly_2024/a.csv", 2, ("2024", "02", "01"), magnitud="08"),
            day_record("hourly_2024/a.csv", 3, ("2024", "02", "02"), magnitud=" 8.0 "),
            day_record("hourly_2024/a.csv", 4, ("2024", "02", "03"), magnitud="10"),
            day_record("hourly_2024/a.csv", 5, ("2024", "02", "30"))]
    out = rd.normalize_readings(day_records(spark, rows))
    assert out.count() == 48


def test_quarantine_and_readings_partition_all_cells(spark):
    rows = [day_record("hourly_2018/a.csv", 2, ("2018", "03", "25")),
            day_record("hourly_2018/a.csv", 3, ("2018", "03", "25")),
            day_record("hourly_2018/a.csv", 4, ("2018", "02", "31"))]
    df = day_records(spark, rows)
    reasons = {r.reason: r["count"] for r in rd.quarantine_cells(df).groupBy("reason").count().collect()}
    assert reasons == {"superseded": 23, "dst_gap": 2, "date": 24}
    assert rd.normalize_readings(df).count() + sum(reasons.values()) == 72


def test_station_id_is_text_before_first_underscore_untrimmed(spark):
    df = day_records(spark, [day_record("hourly_2024/a.csv", 2, ("2024", "3", "3"),
                                        point=" 28079004_8_8")])
    assert {r.station_id for r in rd.normalize_readings(df).collect()} == {" 28079004"}


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("2024", "1")], "ANO string, MES string")
    with pytest.raises(ValueError, match="dia"):
        require_columns(bind_by_name(df), DAY_RECORD_COLUMNS, "day records")


def test_legacy_melt_keeps_gaps_and_invalid_values(spark):
    values = ["0", "x"] + ["7"] * 22
    df = day_records(spark, [day_record("hourly_2024/a.csv", 2, ("2024", "5", "6"), values=values,
                                        flags=["N"] * 24)])
    rows = sorted(rd.legacy_long_readings(df).collect(), key=lambda r: r.time)
    assert len(rows) == 24
    assert rows[0].value is None and rows[1].value is None and rows[2].value == 7.0
    assert rows[0].time == datetime(2024, 5, 6, 0, 30)


def test_cells_are_dealt_before_they_are_sorted(spark):
    df = day_records(spark, [day_record("hourly_2024/a.csv", 2, ("2024", "01", "10"))])
    plan = rd.normalize_readings(df)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange", 1)
    assert "Sort" in above and "Sort" not in below     # a scan task sorts nothing, however large its split
