"""Invariants on the folder of odd rows (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

from pyspark.sql import functions as F
from aerolake.plans import  insights
from aerolake.plans.common import landing, silver_readings


def test_silver_keeps_every_reading(spark, odd_dir):
    readings = landing(spark, odd_dir).measurements.count()
    silver = silver_readings(spark, odd_dir)
    assert silver.count() >= readings
    unmatched = silver.where(F.col("location_name").isNull() & F.col("location_id").isNotNull()).count()
    assert unmatched == 0


def test_comparison_on_odd_rows(spark, odd_dir):
    comparison = insights.compare_locations(spark, odd_dir)
    ranks = sorted(r["rank"] for r in comparison.collect())
    assert ranks == list(range(1, len(ranks) + 1))
