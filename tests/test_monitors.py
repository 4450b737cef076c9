"""Low-cost locations against the nearest monitor: reference SQL, and a search over made-up places by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

from aerolake.operators import monitors
from aerolake.plans.monitors import CHECK_AGAINST_MONITORS_SQL, check_against_monitors
from tests.compare import assert_same, duck

LOCATIONS = "id bigint, isMonitor boolean, coordinates struct<latitude: double, longitude: double>"
READINGS = "location_id bigint, parameter string, unit string, datetime_utc timestamp, value double"
START = dt.datetime(2024, 3, 1)


def _km(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_matches_reference_sql(spark, sf0001):
    assert_same(check_against_monitors(spark, sf0001), duck(sf0001, CHECK_AGAINST_MONITORS_SQL))


def test_nearest_monitor_with_a_shared_hour_at_any_distance(spark):
    rng = random.Random(5)
    spots = {i: (rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(40)}
    # Neighbours across the date line, near a pole, and at one and the same place.
    spots |= {40: (10.0, 179.99), 41: (10.0, -179.99), 42: (89.9, 0.0), 43: (89.9, 180.0), 44: (5.0, 5.0), 45: (5.0, 5.0), 46: (5.0, 5.0)}
    is_monitor = {i: i % 2 == 1 or i == 46 for i in spots}
    hours = {i: set(rng.sample(range(30), 4)) for i in spots} | {44: {1}, 45: {1}, 46: {1}}
    rows = [(i, "o3", "ppm", START + dt.timedelta(hours=h), float(h)) for i in spots for h in hours[i]]
    locations = spark.createDataFrame([(i, is_monitor[i], spots[i]) for i in spots], LOCATIONS)
    found = monitors.check_against_monitors(spark.createDataFrame(rows, READINGS), locations).collect()

    expected = {}
    for i in spots:
        fitting = [(_km(spots[i], spots[j]), j) for j in spots if is_monitor[j] and hours[i] & hours[j]]
        if not is_monitor[i] and fitting:
            expected[i] = min(fitting)[1]
    assert {r.location_id: r.monitor_id for r in found} == expected
    assert expected[44] == 45
    assert all(r.n_hours == len(hours[r.location_id] & hours[r.monitor_id]) and r.bias == 0 == r.mae for r in found)


def test_figures_and_left_out_rows(spark):
    at = [START + dt.timedelta(hours=h) for h in range(3)]
    rows = [(1, "o3", "ppm", at[0], 1.0), (1, "o3", "ppm", at[0], 2.0), (1, "o3", "ppm", at[1], 0.3), (1, "o3", "ppm", at[2], float("nan")),
            (1, "o3", "ppb", at[0], 9.0), (2, "o3", "ppm", at[0], 1.0), (2, "o3", "ppm", at[1], 0.4), (2, "o3", "ppm", at[2], 5.0),
            (3, "o3", "ppm", at[0], 1.0), (None, "o3", "ppm", at[0], 1.0), (1, None, "ppm", at[0], 1.0), (1, "o3", "ppm", None, 1.0)]
    locations = spark.createDataFrame([(1, None, (1.0, 1.0)), (2, True, (1.0, 2.0)), (2, False, (None, 0.0)), (3, False, None)], LOCATIONS)
    row, = monitors.check_against_monitors(spark.createDataFrame(rows, READINGS), locations).collect()
    assert (row.location_id, row.unit, row.monitor_id, row.n_hours, row.bias, row.mae) == (1, "ppm", 2, 2, 0.2, 0.3)
    assert math.isclose(row.correlation, 1.0)


def test_constant_readings_have_no_correlation(spark):
    at = [START + dt.timedelta(hours=h) for h in range(3)]
    rows = [(i, "o3", "ppm", t, 2.0 if i == 1 else float(h)) for i in (1, 2, 3) for h, t in enumerate(at)]
    locations = spark.createDataFrame([(1, False, (1.0, 1.0)), (2, True, (1.0, 2.0)), (3, False, (1.0, 3.0))], LOCATIONS)
    found = monitors.check_against_monitors(spark.createDataFrame(rows, READINGS), locations).collect()
    correlations = {r.location_id: r.correlation for r in found}
    assert correlations[1] is None and math.isclose(correlations[3], 1.0)


def test_no_readings_give_no_rows(spark):
    locations = spark.createDataFrame([], LOCATIONS)
    assert monitors.check_against_monitors(spark.createDataFrame([], READINGS), locations).isEmpty()
