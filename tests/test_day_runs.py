"""Episodes of high days and gaps in a sensor's readings, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from aerolake.operators import day_runs


def _day(n: int) -> dt.date:
    return dt.date(2024, 12, n)


def test_episodes_are_unbroken_runs(spark):
    rows = [(1, None, "ppm", f"2024-12-{d:02d} 10:00:00", v) for d, v in
            [(1, 100.0), (2, 99.9), (2, 180.0), (3, 180.0), (3, float("nan")), (4, 20.0), (6, 150.0), (6, 150.0)]]
    rows += [(1, "o3", "ppm", None, 500.0), (None, "o3", "ppm", "2024-12-01 00:00:00", 500.0)]
    silver = spark.createDataFrame(rows, "location_id bigint, parameter string, unit string, t string, value double") \
        .selectExpr("*", "cast(t as timestamp_ntz) AS datetime_local")
    got = sorted(tuple(r)[3:] for r in day_runs.pollution_episodes(silver).collect())
    assert got == [(_day(1), _day(3), 3, 180.0, _day(2), "Hazardous"),
                   (_day(6), _day(6), 1, 150.0, _day(6), "High (Unhealthy)")]


def test_missing_days_lie_inside_the_reporting_period(spark):
    sensors = spark.createDataFrame(
        [(1, ("2024-12-02T05:00:00Z",), ("2024-12-07T00:00:00Z",)), (1, ("not a time",), None),
         (2, ("2024-12-01T00:00:00Z",), ("2024-12-03T00:00:00Z",)), (3, None, ("2024-12-03T00:00:00Z",))],
        "id bigint, datetimeFirst struct<utc: string>, datetimeLast struct<utc: string>")
    readings = spark.createDataFrame([(1, f"2024-12-{d:02d} 12:00:00") for d in (1, 3, 3, 6, 9)] + [(1, None)],
                                     "sensor_id bigint, t string").selectExpr("sensor_id", "cast(t as timestamp) AS datetime_utc")
    got = sorted(tuple(r) for r in day_runs.missing_days(readings, sensors).collect())
    assert got == [(1, _day(2), _day(3), 1), (1, _day(4), _day(6), 2), (1, _day(7), _day(8), 1), (2, _day(1), _day(4), 3)]
