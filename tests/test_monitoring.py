"""Air quality levels, wind sectors, drift and extracts on rows worked out by hand."""

from __future__ import annotations

import csv
import glob
import os
from datetime import date, datetime

import pytest

from fixtures import day_record, day_records
from panelcast.operators import explore, monitoring, readings
from panelcast.sources.writers import write_csv_per_key

NOON = datetime(2024, 1, 1, 12)


def test_each_pollutant_keeps_its_last_valid_value(spark):
    def line(file, number, code, first_hour, flag="V", point="7_8_8"):
        return day_record(file, number, ("2024", "1", "1"), [first_hour] * 24, [flag] + ["N"] * 23, point, code)

    lines = day_records(spark, [
        line("a", 1, "8", "20"), line("b", 1, "08", "30"), line("c", 1, "8", "99", "N"),
        line("a", 2, "14.0", "5"), line("a", 3, "12", "400"), line("a", 4, "8", "1", point=None)])
    rows = readings.readings_by_pollutant(lines, {"no2": 8, "o3": 14, "so2": 1}).collect()
    assert [tuple(r) for r in rows] == [("7", datetime(2023, 12, 31, 23), 30.0, 5.0, None)]


def test_the_worst_pollutant_sets_the_level(spark):
    rows = [(1, 10.0, None), (2, 10.1, 60.0), (3, 10.1, 60.1), (4, None, 181.0), (5, 26.0, 70.0)]
    hourly = spark.createDataFrame(rows, "k int, no2 double, o3 double")
    limits = {name: monitoring.INDEX_LIMITS[name] for name in ("no2", "o3")}
    found = monitoring.air_quality_index(hourly, limits).orderBy("k").collect()
    assert [(r["level"], r["main_pollutant"]) for r in found] == [
        (1, "no2"), (2, "no2"), (2, "no2"), (6, "o3"), (3, "no2")]


def test_sectors_include_their_lower_edge(spark):
    winds = [(-1.0, 0.0), (360.0, 4.9), (22.5, 5.0), (337.5, 10.0), (337.4, 20.0), (None, 3.0), (3.0, None)]
    hourly = spark.createDataFrame([("s", 10.0, d, v) for d, v in winds] + [("zero", 0.0, 90.0, 1.0)],
                                   "station_id string, no2_ug_m3 double, wind_direction_10m double, wind_speed_10m double")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in monitoring.pollution_rose(hourly).collect()}
    assert found == {("s", "N", 0): (2, 10.0, 40.0), ("s", "NE", 1): (1, 10.0, 20.0), ("s", "N", 2): (1, 10.0, 20.0),
                     ("s", "NW", 3): (1, 10.0, 20.0), ("zero", "E", 0): (1, 0.0, None)}


@pytest.mark.parametrize("values, references", [
    ([5.0], []), ([5.0, 9.0], [9.0, 5.0]), ([1.0, 2.0, 9.0], [5.5, 5.0, 1.5]),
    ([1.0, 2.0, 4.0, 9.0], [4.0, 4.0, 2.0, 2.0]), ([3.0, 3.0, 3.0], [3.0, 3.0, 3.0])])
def test_the_reference_leaves_the_station_itself_out(spark, values, references):
    rows = spark.createDataFrame([(str(i), NOON, v) for i, v in enumerate(values)],
                                 "station_id string, observed_at timestamp, no2_ug_m3 double")
    assert [r["reference"] for r in monitoring.network_reference(rows).orderBy("station_id").collect()] == references


def test_drift_compares_with_the_same_month_a_year_before(spark):
    times = [datetime(2023, 1, 5), datetime(2023, 2, 5), datetime(2024, 1, 31, 22), datetime(2024, 1, 31, 23)]
    rows = [(s, t, v) for t, gap in zip(times, [1.0, 2.0, 5.0, 7.0]) for s, v in (("a", 10.0), ("b", 10.0 + gap))]
    found = monitoring.sensor_drift(spark.createDataFrame(
        rows + [(None, times[0], 99.0)], "station_id string, observed_at timestamp, no2_ug_m3 double"))
    assert [tuple(r) for r in found.where("station_id = 'b'").orderBy("month").collect()] == [
        ("b", date(2023, 1, 1), 1, 11.0, 1.0, None), ("b", date(2023, 2, 1), 1, 12.0, 2.0, None),
        ("b", date(2024, 1, 1), 1, 15.0, 5.0, 4.0), ("b", date(2024, 2, 1), 1, 17.0, 7.0, 5.0)]


def test_an_extract_has_one_ordered_file_per_station(spark, work_dir):
    """Station names are made up; one holds a comma, quotes and a line break."""
    hours = [datetime(2024, 3, 1, 23), datetime(2024, 3, 1, 22), datetime(2024, 3, 2, 22), datetime(2024, 2, 29, 22)]
    rows = [(s, t, float(i)) for s in (" a/1", "b", "unwanted", None) for i, t in enumerate(hours)]
    stations = spark.createDataFrame([(" a/1", 'North, "old"\nsite')], "station_id string, station_name string")
    data = spark.createDataFrame(rows, "station_id string, observed_at timestamp, no2_ug_m3 double")
    lines = explore.numbered_extract(data, stations, date(2024, 3, 1), date(2024, 3, 2), [" a/1", "b", "silent"])
    write_csv_per_key(lines, os.path.join(work_dir, "out"), "station_id", "line")
    files = [list(csv.reader(open(f, newline=""))) for f in glob.glob(os.path.join(work_dir, "out", "*", "*.csv"))]
    found = {f[1][0]: f for f in files}
    assert found.keys() == {" a/1", "b"} and len(files) == 2
    for station, name in ((" a/1", 'North, "old"\nsite'), ("b", "")):
        header, *body = found[station]
        assert header == ["station_id", "line", "station_name", "observed_at", "local_time", "no2_ug_m3"]
        assert [(r[0], r[1], r[2], r[5]) for r in body] == [(station, str(i + 1), name, v) for i, v in enumerate(["1.0", "0.0", "2.0"])]
        assert body[0][4].startswith("2024-03-01T23:00:00")
