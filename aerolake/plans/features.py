"""Feature jobs over silver readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.derived import stored
from aerolake.operators import features
from aerolake.operators.evaluation import numbered_rows, split_blocks, temporal_split
from aerolake.operators.segments import BLOCK
from aerolake.plans.common import derived_root, silver_readings
from aerolake.plans.enrich import SILVER_READINGS_SQL

#: Landed tables that the training set is made of.
TRAINING_INPUTS = ("locations", "sensors", "measurements")


def calendar_features(spark: SparkSession, landing_dir: str, local_time: str = "wall") -> DataFrame:
    """Calendar parts and day-type flags of every silver reading's local time."""
    return features.calendar_features(silver_readings(spark, landing_dir, local_time))


def cyclic_features(spark: SparkSession, landing_dir: str, local_time: str = "wall") -> DataFrame:
    """Sine and cosine encodings of hour, month and day of week of every silver reading."""
    return features.cyclic_features(silver_readings(spark, landing_dir, local_time))


def lag_features(spark: SparkSession, landing_dir: str, keys=features.SERIES_KEYS) -> DataFrame:
    """Values 1, 2, 3, 6, 12, 24 and 168 rows earlier in each series (``keys=("location_id",)`` mixes pollutants)."""
    return features.lag_features(silver_readings(spark, landing_dir), keys)


def rolling_features(spark: SparkSession, landing_dir: str, keys=features.SERIES_KEYS) -> DataFrame:
    """Trailing means, maxima, minima and sample deviations over the last k rows of each series."""
    return features.rolling_features(silver_readings(spark, landing_dir), keys)


def rate_of_change(spark: SparkSession, landing_dir: str, keys=features.SERIES_KEYS) -> DataFrame:
    """Relative change against the value 1, 3 and 24 rows earlier (NULL against a zero)."""
    return features.rate_of_change(silver_readings(spark, landing_dir), keys)


def forecast_target(spark: SparkSession, landing_dir: str, keys=features.SERIES_KEYS) -> DataFrame:
    """The label: the maximum of the next 24 rows of each series."""
    return features.forecast_target(silver_readings(spark, landing_dir), keys)


def feature_table(spark: SparkSession, landing_dir: str, local_time: str = "wall",
                  keys=features.SERIES_KEYS) -> DataFrame:
    """Every series row with its calendar, lag, rolling, change and cyclic features."""
    return features.feature_table(silver_readings(spark, landing_dir, local_time), keys)


def training_frame(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The training set as a lazy plan (not persisted)."""
    return features.training_set(silver_readings(spark, landing_dir))


def split_rows(silver: DataFrame) -> DataFrame:
    """The training set of silver readings, made in one pass and ready to be stored for `read_split`.

    Rows of series that are cut into blocks carry their position in the block;
    how the blocks follow each other is worked out on reading.
    """
    longest = features.longest_series(features.series_rows(silver), list(features.SERIES_KEYS))
    if longest <= features.DEFAULT_BLOCK_ROWS:
        return temporal_split(features.training_set(silver), longest=longest)
    return numbered_rows(features.training_set(silver, keep_blocks=True), [*features.SERIES_KEYS, BLOCK])


def read_split(stored_rows: DataFrame) -> DataFrame:
    """Stored `split_rows` with each row's position in its series and its split."""
    return split_blocks(stored_rows) if BLOCK in stored_rows.columns else stored_rows


def split_training_set(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """The training set with each row's position and split, stored for the fit and evaluation steps.

    Later steps scan the stored rows instead of running the feature windows
    again. A stored set is used only while the landed files it was made from
    are unchanged.
    """
    inputs = [f"{landing_dir.rstrip('/')}/{name}.parquet" for name in TRAINING_INPUTS]
    root = derived_root(spark, landing_dir, warehouse)
    return read_split(stored(spark, root, "training_set", inputs, lambda: split_rows(silver_readings(spark, landing_dir))))


def training_set(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """The stored training set without its split."""
    return split_training_set(spark, landing_dir, warehouse).drop("position", "series_rows", "split")


def training_set_reference_mode(spark: SparkSession, landing_dir: str, location_name: str | None = None) -> DataFrame:
    """The single-site training set: one location, pollutants mixed in one series, instant-mode time,
    every column required non-NULL.

    Without a name, the location with the most readings is used (ties by name).
    """
    silver = silver_readings(spark, landing_dir, local_time="instant")
    if location_name is not None:
        chosen = silver.where(F.col("location_name") == F.lit(location_name))
    else:
        busiest = (silver.where(F.col("location_name").isNotNull())
                   .groupBy("location_name").count()
                   .orderBy(F.col("count").desc(), F.col("location_name").asc()).limit(1)
                   .select("location_name"))
        chosen = silver.join(busiest, "location_name", "left_semi")
    return features.training_set(chosen, keys=("location_id",), require_all_columns=True)


def feature_preview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ten training rows, first by series and time, with a handful of columns."""
    return features.feature_preview(training_frame(spark, landing_dir))


# Reference SQL (DuckDB) stating what the feature jobs return.
SERIES_WINDOW_SQL = ("PARTITION BY location_id, parameter ORDER BY datetime_utc, sensor_id, value")

CALENDAR_PARTS_SQL = """
year({t}) AS year, month({t}) AS month, day({t}) AS day, hour({t}) AS hour, dayofweek({t}) + 1 AS day_of_week,
week({t}) AS week_of_year,
CASE WHEN dayofweek({t}) + 1 IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
CASE WHEN hour({t}) IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END AS is_rush_hour,
CASE WHEN month({t}) IN (12, 1, 2) THEN 1 WHEN month({t}) IN (3, 4, 5) THEN 2 WHEN month({t}) IN (6, 7, 8) THEN 3
     ELSE 4 END AS season
"""
CYCLIC_SQL = """
sin(2 * pi() * {h} / 24) AS hour_sin, cos(2 * pi() * {h} / 24) AS hour_cos,
sin(2 * pi() * {m} / 12) AS month_sin, cos(2 * pi() * {m} / 12) AS month_cos,
sin(2 * pi() * {d} / 7) AS day_of_week_sin, cos(2 * pi() * {d} / 7) AS day_of_week_cos
"""
LAGS_SQL = ", ".join(f"lag(value, {k}) OVER w AS {name}" for name, k in [
    ("lag_1h", 1), ("lag_2h", 2), ("lag_3h", 3), ("lag_6h", 6), ("lag_12h", 12), ("lag_24h", 24),
    ("lag_1d_same_hour", 24), ("lag_7d_same_hour", 168)])
ROLLING_SQL = ", ".join(
    f"{fn}(value) OVER (w ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW) AS {name}_{k}h"
    for name, fn, ks in [("rolling_mean", "avg", (3, 6, 12, 24)), ("rolling_max", "max", (3, 12, 24)),
                         ("rolling_min", "min", (3, 12)), ("rolling_std", "stddev_samp", (12, 24))]
    for k in ks)
RATES_SQL = ", ".join(
    f"(value - lag(value, {k}) OVER w) / NULLIF(lag(value, {k}) OVER w, 0) AS rate_change_{k}h" for k in (1, 3, 24))
TARGET_SQL = "max(value) OVER (w ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS target_max_next_24h"
SERIES_ROWS_SQL = f"SELECT * FROM ({SILVER_READINGS_SQL}) WHERE location_id IS NOT NULL AND datetime_utc IS NOT NULL"

CALENDAR_FEATURES_SQL = f"""
SELECT sensor_id, datetime_utc, datetime_local, {CALENDAR_PARTS_SQL.format(t='datetime_local')}
FROM ({SILVER_READINGS_SQL})
"""
CYCLIC_FEATURES_SQL = f"""
SELECT sensor_id, datetime_utc, datetime_local,
       {CYCLIC_SQL.format(h='hour(datetime_local)', m='month(datetime_local)', d='(dayofweek(datetime_local) + 1)')}
FROM ({SILVER_READINGS_SQL})
"""
LAG_FEATURES_SQL = f"""
SELECT location_id, parameter, sensor_id, datetime_utc, value, {LAGS_SQL}
FROM ({SERIES_ROWS_SQL}) WINDOW w AS ({SERIES_WINDOW_SQL})
"""
ROLLING_FEATURES_SQL = f"""
SELECT location_id, parameter, sensor_id, datetime_utc, value, {ROLLING_SQL}
FROM ({SERIES_ROWS_SQL}) WINDOW w AS ({SERIES_WINDOW_SQL})
"""
RATE_OF_CHANGE_SQL = f"""
SELECT location_id, parameter, sensor_id, datetime_utc, value, {RATES_SQL}
FROM ({SERIES_ROWS_SQL}) WINDOW w AS ({SERIES_WINDOW_SQL})
"""
FORECAST_TARGET_SQL = f"""
SELECT location_id, parameter, sensor_id, datetime_utc, value, {TARGET_SQL}
FROM ({SERIES_ROWS_SQL}) WINDOW w AS ({SERIES_WINDOW_SQL})
"""
FEATURES_WITH_TARGET_SQL = f"""
SELECT *, {CYCLIC_SQL.format(h='hour', m='month', d='day_of_week')}
FROM (SELECT *, {CALENDAR_PARTS_SQL.format(t='datetime_local')}, {LAGS_SQL}, {ROLLING_SQL}, {RATES_SQL}, {TARGET_SQL}
      FROM ({SERIES_ROWS_SQL}) WINDOW w AS ({SERIES_WINDOW_SQL}))
"""
FEATURE_TABLE_SQL = f"SELECT {', '.join(features.FEATURE_TABLE_COLUMNS)} FROM ({FEATURES_WITH_TARGET_SQL})"
_MODEL_COLUMNS = ", ".join(features.MODEL_FEATURES)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in features.MODEL_FEATURES
                         + [features.TARGET])
TRAINING_SET_SQL = f"""
SELECT location_id, parameter, sensor_id, datetime_utc, datetime_local, {_MODEL_COLUMNS}, target_max_next_24h
FROM ({FEATURES_WITH_TARGET_SQL}) WHERE {_COMPLETE}
"""
FEATURE_PREVIEW_SQL = f"""
SELECT location_id, parameter, datetime_local, value, hour(datetime_local) AS hour,
       dayofweek(datetime_local) + 1 AS day_of_week, lag_1h, lag_24h, rolling_mean_24h, target_max_next_24h
FROM ({TRAINING_SET_SQL}) ORDER BY location_id, parameter, datetime_utc, sensor_id, value LIMIT 10
"""
