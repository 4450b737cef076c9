"""The forecaster and diagnostic jobs, run through their plans on a landing zone."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from aerolake.operators import evaluation as steps
from aerolake.plans import evaluation
from aerolake.plans.features import training_set


def rows(frame):
    return sorted(map(repr, frame.collect()))


def test_jobs_side_by_side_agree_with_one_by_one(spark, sf0001, warehouse):
    jobs = (evaluation.residuals, evaluation.prediction_tail, evaluation.temporal_split)
    with ThreadPoolExecutor(len(jobs)) as pool:
        together = list(pool.map(lambda job: rows(job(spark, sf0001, warehouse)), jobs))
    assert together == [rows(job(spark, sf0001, warehouse)) for job in jobs]


def test_new_readings_renew_the_training_set(spark, sf0001, warehouse, tmp_path):
    for name in ("locations", "sensors", "measurements"):
        frame = spark.read.parquet(f"{sf0001}/{name}.parquet")
        half = frame.where("datetime_utc < '2024-11-01'") if name == "measurements" else frame
        half.write.parquet(f"{tmp_path}/{name}.parquet")
    before = training_set(spark, str(tmp_path), warehouse).count()
    late = spark.read.parquet(f"{sf0001}/measurements.parquet").where("datetime_utc >= '2024-11-01'")
    late.write.mode("append").parquet(f"{tmp_path}/measurements.parquet")
    assert training_set(spark, str(tmp_path), warehouse).count() > before


@pytest.fixture()
def scored(spark):
    """Made-up test rows: a series without a pollutant, and one whose actual values are all equal."""
    data = [(1, None, i, float(i), float(i + 1)) for i in range(5)] + [(2, "o3", i, 0.1, 0.1 + i) for i in range(3)]
    return spark.createDataFrame(
        data, "location_id int, parameter string, position int, target_max_next_24h double, rolling_max_24h double") \
        .withColumn("split", F.lit("test")).withColumn("datetime_utc", F.lit("2024-12-01").cast("timestamp"))


def test_diagnostics_keep_series_without_a_pollutant(scored):
    assert steps.residuals(scored).where("parameter IS NULL").count() == 5
    metrics = {r.location_id: r for r in steps.forecast_metrics(scored).collect()}
    assert metrics[1].n_test == 5 and metrics[2].test_r2 == 0.0
    assert steps.residual_histogram(scored).where("parameter IS NULL").agg(F.sum("count")).first()[0] == 5
    assert steps.error_by_range(scored).where("parameter IS NULL").agg(F.sum("n_rows")).first()[0] == 4
