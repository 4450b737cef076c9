"""Column expressions: ozone AQI, risk bands, lenient numbers, exact means and local time."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from aerolake.functions.aqi import health_message, health_risk, ozone_aqi, ozone_category
from aerolake.functions.numeric import exact_mean, exact_sums, lenient_double
from aerolake.functions.time import iso_instant, local_time


def _values(spark, values, expr):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "c double")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_ozone_aqi_band_edges(spark):
    conc = [-5, 0, 54, 108, 108.01, 124, 140, 140.01, 170, 170.01, 210, 210.01, 400, 900]
    want = [-2.3, 0.0, 25.0, 50.0, 51.0, 75.5, 100.0, 101.0, 150.0, 151.0, 200.0, 201.0, 300.0, 300.0]
    assert _values(spark, conc, ozone_aqi) == want


def test_ozone_aqi_rounds_the_exact_binary_value_half_to_even(spark):
    # 0.35 is stored just below .35, 0.25 is an exact tie that goes to the even digit.
    got = spark.range(1).select(ozone_aqi(F.lit(0.35 * 108 / 50)).alias("a")).first()["a"]
    assert got == round((50 / 108) * (0.35 * 108 / 50), 1)


def test_ozone_category_and_messages(spark):
    assert _values(spark, [108, 400, 400.01, None], ozone_category) == ["Good", "Very Unhealthy", "Hazardous", None]
    nan = _values(spark, [float("nan")], ozone_aqi)[0]
    assert math.isnan(nan)
    assert _values(spark, [float("nan")], ozone_category) == ["Hazardous"]
    msgs = _values(spark, [10, 420], lambda c: health_message(ozone_category(c)))
    assert msgs[0].startswith("Air quality is satisfactory")
    assert msgs[1].startswith("Health alert")


def test_health_risk_bands(spark):
    got = _values(spark, [59.99, 60, 100, 180, None, float("nan")], health_risk)
    assert got == ["Low (Good)", "Moderate", "High (Unhealthy)", "Hazardous", "Hazardous", "Hazardous"]


def test_lenient_double(spark):
    texts = ["0", "-3", "1.5", " 2.5 ", "abc", "", "n/a", "1,5", None, "NaN", '"Infinity"', "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_double(F.col("t"))).collect()]
    assert got[:4] == [0.0, -3.0, 1.5, 2.5]
    assert got[4:9] == [None] * 5
    assert math.isnan(got[9]) and got[10] == math.inf and got[11] == 1000.0


@pytest.mark.parametrize("values,want", [
    ([1.005, 1.0], 1.0),      # mean 1.0025 rounds down
    ([0.125], 0.13),          # a decimal tie rounds away from zero
    ([-0.125], -0.13),
    ([0.1, 0.2], 0.15),
    ([1.0, 2.0, 2.0], 1.67),
    ([2e18, 4.0], 1e18 + 2),
    ([0.00499999999999], 0.0),
    ([1e30, 3e30], 2e30),
    ([None], None),
])
def test_exact_mean(spark, values, want):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    sums = df.agg(F.count("v").alias("n"), *[total.alias(name) for name, total in exact_sums(F.col("v")).items()])
    assert sums.select(exact_mean(F.col("n"), 2)).first()[0] == want


def test_local_time_modes(spark):
    df = spark.createDataFrame([("2024-06-02T01:00:00+02:00",), ("garbage",)], "s string")
    wall = [r[0] for r in df.select(local_time(F.col("s"), "wall")).collect()]
    instant = [r[0] for r in df.select(local_time(F.col("s"), "instant")).collect()]
    assert wall == [dt.datetime(2024, 6, 2, 1, 0), None]
    assert instant == [dt.datetime(2024, 6, 1, 23, 0), None]
    with pytest.raises(ValueError):
        local_time(F.col("s"), "solar")


def test_a_time_without_a_date_is_no_instant(spark):
    times = spark.createDataFrame([("12:30:00",), ("2024-12-01T12:30:00Z",), ("",)], "t string")
    found = [r[0] for r in times.select(iso_instant("t").isNotNull()).collect()]
    assert found == [False, True, False]
