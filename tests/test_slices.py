from datetime import date, datetime

import pytest

from panelcast.operators.explore import ordered_preview, slice_readings

MONDAY, TUESDAY = datetime(2024, 1, 1, 5), datetime(2024, 1, 2, 5)


@pytest.fixture()
def readings(spark):
    rows = [("north", MONDAY, None), ("north", TUESDAY, None), ("south", MONDAY, 7.0), ("south", TUESDAY, 3.0),
            (None, MONDAY, None)]
    return spark.createDataFrame(rows, "station_name string, time timestamp, value double")


def test_each_slice_adds_one_predicate(readings):
    assert slice_readings(readings).count() == 5
    assert {r["value"] for r in slice_readings(readings, station_names=["south"]).collect()} == {7.0, 3.0}
    missing = slice_readings(readings, missing_on=date(2024, 1, 1)).collect()
    assert {(r["station_name"], r["time"]) for r in missing} == {("north", MONDAY), (None, MONDAY)}
    assert {r["time"] for r in slice_readings(readings, exclude_time=MONDAY).collect()} == {TUESDAY}
    both = slice_readings(readings, station_names=["north"], missing_on=date(2024, 1, 2)).collect()
    assert [(r["station_name"], r["time"]) for r in both] == [("north", TUESDAY)]


def test_preview_keeps_the_first_rows_in_key_order(readings):
    shown = ordered_preview(readings.where("value IS NOT NULL"), ["value"], 1).collect()
    assert [r["value"] for r in shown] == [3.0]
    assert ordered_preview(readings, ["time", "station_name"], 2).collect()[1]["station_name"] == "north"
