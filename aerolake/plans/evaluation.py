"""Split, scaling and diagnostic jobs over the persisted training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import evaluation
from aerolake.operators.features import MODEL_FEATURES
from aerolake.plans.features import TRAINING_SET_SQL, split_training_set


def split_frame(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """The persisted training set with each row's position and split."""
    return split_training_set(spark, landing_dir, warehouse)


def temporal_split(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Position and train/val/test split of every training row."""
    return split_frame(spark, landing_dir, warehouse).select(
        "location_id", "parameter", "position", "sensor_id", "datetime_utc", "split")


def split_profile(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Row count and time range of each split of each series."""
    return evaluation.split_profile(split_frame(spark, landing_dir, warehouse))


def minmax_scale(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """The 32 features scaled by their train-split range."""
    return evaluation.minmax_scale(split_frame(spark, landing_dir, warehouse))


def scaler_statistics(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each feature's train-split minimum, maximum and span."""
    return evaluation.scaler_statistics(evaluation.scaler_fit(split_frame(spark, landing_dir, warehouse)))


def forecast_metrics(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Test-split MAE, RMSE, R² and MAPE per series of the trailing-maximum stand-in predictor."""
    return evaluation.forecast_metrics(split_frame(spark, landing_dir, warehouse))


def residuals(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Actual, predicted and residual of every test row, with the series' mean residual."""
    return evaluation.residuals(split_frame(spark, landing_dir, warehouse))


def residual_histogram(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """A 50-bin histogram of each series' test residuals."""
    return evaluation.residual_histogram(split_frame(spark, landing_dir, warehouse))


def error_by_range(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean absolute error in nine equal bins of the actual value, per series."""
    return evaluation.error_by_range(split_frame(spark, landing_dir, warehouse))


def prediction_tail(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """The last 500 test actuals and predictions of each series."""
    return evaluation.prediction_tail(split_frame(spark, landing_dir, warehouse))


# Reference SQL (DuckDB) for the split and the stand-in diagnostics.
_TIE_BREAK = ", ".join(c for c in MODEL_FEATURES + ["target_max_next_24h"] if c != "value")
TEMPORAL_SPLIT_BASE_SQL = f"""
SELECT *, CASE WHEN position <= floor(n * 0.7::DOUBLE) THEN 'train'
               WHEN position <= floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'val' ELSE 'test' END AS split
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY location_id, parameter
                                        ORDER BY datetime_utc, sensor_id, value, {_TIE_BREAK}) AS INTEGER) AS position,
             count(*) OVER (PARTITION BY location_id, parameter) AS n
      FROM ({TRAINING_SET_SQL}))
"""
TEMPORAL_SPLIT_SQL = f"""
SELECT location_id, parameter, position, sensor_id, datetime_utc, split FROM ({TEMPORAL_SPLIT_BASE_SQL})
"""
SPLIT_PROFILE_SQL = f"""
SELECT location_id, parameter, split, count(*) AS n_rows, min(datetime_utc) AS first_utc,
       max(datetime_utc) AS last_utc
FROM ({TEMPORAL_SPLIT_BASE_SQL}) GROUP BY location_id, parameter, split
"""
FORECAST_METRICS_SQL = f"""
WITH t AS (SELECT location_id, parameter, target_max_next_24h AS actual, rolling_max_24h AS predicted
           FROM ({TEMPORAL_SPLIT_BASE_SQL}) WHERE split = 'test'),
m AS (SELECT *, avg(actual) OVER (PARTITION BY location_id, parameter) AS mean_actual FROM t)
SELECT location_id, parameter, count(*) AS n_test, avg(abs(actual - predicted)) AS test_mae,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS test_rmse,
       CASE WHEN sum((actual - mean_actual) * (actual - mean_actual)) = 0
            THEN CASE WHEN sum((actual - predicted) * (actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((actual - predicted) * (actual - predicted))
                     / sum((actual - mean_actual) * (actual - mean_actual)) END AS test_r2,
       100 * avg(CASE WHEN actual <> 0 THEN abs(actual - predicted) / abs(actual) END) AS test_mape,
       count(*) FILTER (WHERE actual = 0) AS zero_actuals
FROM m GROUP BY location_id, parameter
"""
PREDICTION_TAIL_SQL = f"""
SELECT location_id, parameter, position, datetime_utc, target_max_next_24h AS actual, rolling_max_24h AS predicted
FROM ({TEMPORAL_SPLIT_BASE_SQL}) WHERE split = 'test' AND position > n - 500
"""

_SPAN_SQL = "CASE WHEN hi_{f} = lo_{f} THEN 1.0 ELSE hi_{f} - lo_{f} END"
_FIT_SQL = ", ".join(f"min({f}::DOUBLE) AS lo_{f}, max({f}::DOUBLE) AS hi_{f}" for f in MODEL_FEATURES)
MINMAX_SCALE_SQL = f"""
WITH s AS ({TEMPORAL_SPLIT_BASE_SQL}), fit AS (SELECT {_FIT_SQL} FROM s WHERE split = 'train')
SELECT location_id, parameter, position, split,
       {", ".join(f"({f}::DOUBLE - lo_{f}) / {_SPAN_SQL.format(f=f)} AS {f}" for f in MODEL_FEATURES)},
       target_max_next_24h
FROM s CROSS JOIN fit
"""
SCALER_STATISTICS_SQL = f"""
WITH s AS ({TEMPORAL_SPLIT_BASE_SQL}), fit AS (SELECT {_FIT_SQL} FROM s WHERE split = 'train')
{" UNION ALL ".join(f"SELECT '{f}' AS feature, lo_{f} AS lo, hi_{f} AS hi, {_SPAN_SQL.format(f=f)} AS span FROM fit"
                    for f in MODEL_FEATURES)}
"""
_TEST_SQL = f"""
SELECT *, target_max_next_24h AS actual, rolling_max_24h AS predicted,
       target_max_next_24h - rolling_max_24h AS residual
FROM ({TEMPORAL_SPLIT_BASE_SQL}) WHERE split = 'test'
"""
RESIDUALS_SQL = f"""
SELECT location_id, parameter, position, datetime_utc, actual, predicted, residual,
       avg(residual) OVER (PARTITION BY location_id, parameter) AS mean_residual
FROM ({_TEST_SQL})
"""
_BIN_SQL = """least(greatest(
  CASE WHEN {x} < {lo} + ((floor(({x} - {lo}) / {w})::BIGINT + 1) - 1)::DOUBLE * {w}
       THEN floor(({x} - {lo}) / {w})::BIGINT
       WHEN {x} >= {lo} + (floor(({x} - {lo}) / {w})::BIGINT + 1)::DOUBLE * {w}
       THEN floor(({x} - {lo}) / {w})::BIGINT + 2
       ELSE floor(({x} - {lo}) / {w})::BIGINT + 1 END, 1), {n})"""
RESIDUAL_HISTOGRAM_SQL = f"""
WITH t AS ({_TEST_SQL}),
r AS (SELECT location_id, parameter,
             CASE WHEN min(residual) = max(residual) THEN min(residual) - 0.5 ELSE min(residual) END AS lo,
             CASE WHEN min(residual) = max(residual) THEN max(residual) + 0.5 ELSE max(residual) END AS hi
      FROM t GROUP BY ALL),
g AS (SELECT *, (hi - lo) / 50.0 AS w FROM r),
c AS (SELECT t.location_id, t.parameter, {_BIN_SQL.format(x='t.residual', lo='g.lo', w='g.w', n=50)} AS bin,
             count(*) AS n
      FROM t JOIN g ON t.location_id = g.location_id AND t.parameter IS NOT DISTINCT FROM g.parameter GROUP BY ALL),
b AS (SELECT g.*, range AS bin FROM g, range(1, 51))
SELECT b.location_id, b.parameter, CAST(b.bin AS INTEGER) AS bin, b.lo + (b.bin - 1)::DOUBLE * b.w AS bin_low,
       b.lo + b.bin::DOUBLE * b.w AS bin_high, coalesce(c.n, 0) AS count
FROM b LEFT JOIN c ON b.location_id = c.location_id AND b.parameter IS NOT DISTINCT FROM c.parameter AND b.bin = c.bin
"""
ERROR_BY_RANGE_SQL = f"""
WITH t AS ({_TEST_SQL}),
g AS (SELECT location_id, parameter, min(actual) AS lo, max(actual) AS hi, (max(actual) - min(actual)) / 9.0 AS step
      FROM t GROUP BY ALL),
c AS (SELECT t.location_id, t.parameter, {_BIN_SQL.format(x='t.actual', lo='g.lo', w='g.step', n=9)} AS bin,
             count(*) AS n, avg(abs(t.actual - t.predicted)) AS mae
      FROM t JOIN g ON t.location_id = g.location_id AND t.parameter IS NOT DISTINCT FROM g.parameter
      WHERE t.actual < g.hi AND g.step > 0 GROUP BY ALL),
b AS (SELECT g.*, range AS bin FROM g, range(1, 10))
SELECT b.location_id, b.parameter, CAST(b.bin AS INTEGER) AS bin,
       ((b.lo + (b.bin - 1)::DOUBLE * b.step) + CASE WHEN b.bin = 9 THEN b.hi ELSE b.lo + b.bin::DOUBLE * b.step END)
       / 2.0 AS center,
       coalesce(c.n, 0) AS n_rows, c.mae
FROM b LEFT JOIN c ON b.location_id = c.location_id AND b.parameter IS NOT DISTINCT FROM c.parameter AND b.bin = c.bin
"""
