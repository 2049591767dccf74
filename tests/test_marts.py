"""Mart builds and their data tests over a few made-up day records, with results worked out by hand."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from fixtures import day_record, day_records
from panelcast.operators import quality
from panelcast.plans import marts

CATALOGUE = ("source_file string, line_number long, codigo string, codigo_corto string, estacion string, direccion string, "
             "cod_tipo string, nom_tipo string, altitud string, longitud string, latitud string, fecha_alta string, "
             "no2 string, so2 string, co string, pm10 string, o3 string")
WEATHER = ("doc_id long, fetched_at timestamp, request_start string, request_end string, request_latitude double, "
           "request_longitude double, payload string")


@pytest.fixture()
def landed(spark, work_dir):
    """Two winter days at one known station, one of them partly invalid, and one at an unlisted station."""
    low = ["-5"] + ["10"] * 23
    half = ["V"] * 12 + ["N"] * 12
    lines = [day_record("hourly_2024/m01.csv", 2, ("2024", "1", "10"), values=low),
             day_record("hourly_2024/m01.csv", 3, ("2024", "1", "11"), values=["20"] * 24, flags=half),
             day_record("hourly_2024/m01.csv", 4, ("2024", "1", "10"), point="28079099_8_8")]
    folder = os.path.join(work_dir, "landed")
    day_records(spark, lines).write.parquet(f"{folder}/aq_day_records.parquet")
    stations = [("s.csv", 2, "28079004", "4", "Plaza", "X"), ("s.csv", 3, "28079005", "5", "Park", None)]
    spark.createDataFrame([(f, n, code, short, name, *[None] * 7, no2, *[None] * 4)
                           for f, n, code, short, name, no2 in stations], CATALOGUE).write.parquet(
        f"{folder}/station_catalogue.parquet")
    spark.createDataFrame([], WEATHER).write.parquet(f"{folder}/weather_payloads.parquet")
    return folder


def test_daily_mart_counts_utc_days_of_listed_stations(spark, landed, work_dir):
    rows = marts.build_marts(spark, landed, os.path.join(work_dir, "marts")).orderBy("observed_date").collect()
    # Local winter time is an hour ahead of UTC, so each local day starts on the UTC day before.
    # The one hour on 9 January is negative, hence invalid.
    assert [(r["station_id"], r["station_name"], r["observed_date"], r["observed_hours"], r["avg_no2_ug_m3"],
             r["min_no2_ug_m3"], r["max_no2_ug_m3"]) for r in rows] == [
        ("28079004", "Plaza", datetime(2024, 1, 10), 24, (23 * 10 + 20) / 24, 10.0, 20.0),
        ("28079004", "Plaza", datetime(2024, 1, 11), 11, 20.0, 20.0, 20.0)]


def test_data_tests_find_readings_of_unlisted_stations(spark, landed, work_dir):
    rows = marts.run_data_tests(spark, landed, os.path.join(work_dir, "marts")).collect()
    assert {r["test_name"]: r["failures"] for r in rows if r["status"] == "fail"} == {
        "relationship:stg_readings:station_id": 24}
    assert all(r["failures"] == 0 for r in rows if r["status"] == "pass") and len(rows) > 20


def test_layer_tests_count_broken_rows(spark):
    layer = spark.createDataFrame([("a", 1, 5.0), ("a", 1, -1.0), ("a", 2, None), (None, 3, -2.0), ("b", 1, 0.0)],
                                  "id string, hour int, value double")
    parts = quality.layer_tests("made", layer, ["id", "value"], ["value"], ["id", "hour"])
    found = {r["test_name"]: r["failures"] for part in parts for r in part.collect()}
    assert found == {"not_null:made:id": 1, "not_null:made:value": 1, "non_negative:made:value": 2, "unique:made:id,hour": 1}
