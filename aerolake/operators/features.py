"""Time-series features of each series, and the forecaster's training set.

A series is the readings of one ``(location_id, parameter)`` (or of one
location with pollutants mixed), ordered by
``datetime_utc``, then ``sensor_id``, then ``value`` (NaN last). Offsets and
frames count rows, not hours: gaps in time stretch every lag and frame.

All lags, rolling frames and the target share one window specification, so
one sort serves the whole feature table. By default the window runs over
blocks of a series with borrowed neighbour rows (see
:mod:`aerolake.operators.segments`), so no task ever holds more than one block
of a long series; ``block_rows=None`` runs one window per whole series instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.time import calendar_parts, cyclic
from aerolake.operators.segments import BLOCK, DEFAULT_BLOCK_ROWS, OWN, halo_blocks, longest_series
from aerolake.schemas import SILVER_COLUMNS

SERIES_KEYS = ("location_id", "parameter")
ORDER_COLUMNS = ("datetime_utc", "sensor_id", "value")

CALENDAR_COLUMNS = ["year", "month", "day", "hour", "day_of_week", "week_of_year", "is_weekend",
                    "is_rush_hour", "season"]
LAGS = {"lag_1h": 1, "lag_2h": 2, "lag_3h": 3, "lag_6h": 6, "lag_12h": 12, "lag_24h": 24,
        "lag_1d_same_hour": 24, "lag_7d_same_hour": 168}
ROLLING = [("rolling_mean", "avg", (3, 6, 12, 24)), ("rolling_max", "max", (3, 12, 24)),
           ("rolling_min", "min", (3, 12)), ("rolling_std", "stddev_samp", (12, 24))]
ROLLING_COLUMNS = [f"{prefix}_{k}h" for prefix, _, ks in ROLLING for k in ks]
RATES = {"rate_change_1h": 1, "rate_change_3h": 3, "rate_change_24h": 24}
CYCLIC_COLUMNS = ["hour_sin", "hour_cos", "month_sin", "month_cos", "day_of_week_sin", "day_of_week_cos"]
TARGET = "target_max_next_24h"
HORIZON = 24
FEATURE_TABLE_COLUMNS = (list(SILVER_COLUMNS) + CALENDAR_COLUMNS + list(LAGS) + ROLLING_COLUMNS + list(RATES)
                         + CYCLIC_COLUMNS)

# The 32 forecaster inputs, in model order.
MODEL_FEATURES = (["value"] + CYCLIC_COLUMNS + ["is_weekend", "is_rush_hour", "season"] + list(LAGS)
                  + ROLLING_COLUMNS + list(RATES))

_AGGS = {"avg": F.avg, "max": F.max, "min": F.min, "stddev_samp": F.stddev_samp}


def series_order() -> list[Column]:
    return [F.col(c).asc() for c in ORDER_COLUMNS]


def series_window(keys=SERIES_KEYS):
    return Window.partitionBy(*keys).orderBy(*series_order())


# Row frames reach at most this far back (the weekly lag) and ahead (the target).
MAX_HISTORY = max(LAGS.values())


def windowed(rows: DataFrame, keys, make_cols, block_rows: int | None = DEFAULT_BLOCK_ROWS,
             keep_blocks: bool = False) -> DataFrame:
    """``rows`` plus the window columns ``make_cols(window)`` computed over each series in order.

    When the longest series fits in one block (measured first, over the key
    columns only), one window per series is the cheaper plan; otherwise the
    series are cut into blocks. With ``keep_blocks`` they always are, and each
    row keeps the number of its block.
    """
    keys = list(keys)
    if not keep_blocks and (block_rows is None or longest_series(rows, keys) <= block_rows):
        return rows.select("*", *make_cols(series_window(keys)))
    blocks = halo_blocks(rows, keys, MAX_HISTORY, HORIZON, block_rows)
    out = blocks.select("*", *make_cols(series_window([*keys, BLOCK]))).where(F.col(OWN)).drop(OWN)
    return out if keep_blocks else out.drop(BLOCK)


def series_rows(silver: DataFrame) -> DataFrame:
    """Rows that belong to a series: a known location and a known time."""
    return silver.where(F.col("location_id").isNotNull() & F.col("datetime_utc").isNotNull())


def calendar_columns(ts: Column) -> list[Column]:
    parts = calendar_parts(ts)
    return [parts[c].alias(c) for c in CALENDAR_COLUMNS]


def cyclic_columns(hour: Column, month: Column, day_of_week: Column) -> list[Column]:
    hs, hc = cyclic(hour, 24)
    ms, mc = cyclic(month, 12)
    ds, dc = cyclic(day_of_week, 7)
    return [hs.alias("hour_sin"), hc.alias("hour_cos"), ms.alias("month_sin"), mc.alias("month_cos"),
            ds.alias("day_of_week_sin"), dc.alias("day_of_week_cos")]


def lag_columns(w) -> list[Column]:
    return [F.lag("value", k).over(w).alias(name) for name, k in LAGS.items()]


def rolling_columns(w) -> list[Column]:
    cols = []
    for prefix, agg, ks in ROLLING:
        for k in ks:
            cols.append(_AGGS[agg]("value").over(w.rowsBetween(1 - k, 0)).alias(f"{prefix}_{k}h"))
    return cols


def rate_columns(w) -> list[Column]:
    v = F.col("value")
    return [F.try_divide(v - F.lag("value", k).over(w), F.lag("value", k).over(w)).alias(name)
            for name, k in RATES.items()]


def target_column(w) -> Column:
    """Maximum of the next 24 rows, excluding the current one; NULL on the last row."""
    return F.max("value").over(w.rowsBetween(1, HORIZON)).alias(TARGET)


def calendar_features(silver: DataFrame, time_col: str = "datetime_local") -> DataFrame:
    """Calendar parts and day-type flags of each reading's local time."""
    return silver.select("sensor_id", "datetime_utc", "datetime_local", *calendar_columns(F.col(time_col)))


def cyclic_features(silver: DataFrame, time_col: str = "datetime_local") -> DataFrame:
    """Sine and cosine of hour of day, month and day of week (Sunday is 1)."""
    ts = F.col(time_col)
    return silver.select("sensor_id", "datetime_utc", "datetime_local",
                         *cyclic_columns(F.hour(ts), F.month(ts), F.dayofweek(ts)))


def _series_select(silver: DataFrame, make_cols, keys=SERIES_KEYS, block_rows=DEFAULT_BLOCK_ROWS) -> DataFrame:
    base = series_rows(silver).select(*keys, "sensor_id", "datetime_utc", "value")
    return windowed(base, keys, make_cols, block_rows)


def lag_features(silver: DataFrame, keys=SERIES_KEYS, block_rows=DEFAULT_BLOCK_ROWS) -> DataFrame:
    return _series_select(silver, lag_columns, keys, block_rows)


def rolling_features(silver: DataFrame, keys=SERIES_KEYS, block_rows=DEFAULT_BLOCK_ROWS) -> DataFrame:
    return _series_select(silver, rolling_columns, keys, block_rows)


def rate_of_change(silver: DataFrame, keys=SERIES_KEYS, block_rows=DEFAULT_BLOCK_ROWS) -> DataFrame:
    return _series_select(silver, rate_columns, keys, block_rows)


def forecast_target(silver: DataFrame, keys=SERIES_KEYS, block_rows=DEFAULT_BLOCK_ROWS) -> DataFrame:
    return _series_select(silver, lambda w: [target_column(w)], keys, block_rows)


def feature_table(silver: DataFrame, keys=SERIES_KEYS, with_target: bool = False,
                  block_rows: int | None = DEFAULT_BLOCK_ROWS, full_horizon: bool = False,
                  keep_blocks: bool = False) -> DataFrame:
    """Every series row with its calendar, lag, rolling, change and cyclic features.

    ``datetime_local`` supplies the calendar: silver built in ``wall`` mode
    gives the site's wall clock, silver built in ``instant`` mode the UTC clock.
    """
    base = series_rows(silver).select(*SILVER_COLUMNS)

    def make_cols(w):
        cols = [*lag_columns(w), *rolling_columns(w), *rate_columns(w)]
        if with_target:
            cols.append(target_column(w))
        if full_horizon:
            cols.append(F.count(F.lit(1)).over(w.rowsBetween(1, HORIZON)).alias("_ahead"))
        return cols

    out = windowed(base, keys, make_cols, block_rows, keep_blocks)
    # The calendar comes last, so that it isn't shuffled with the readings.
    out = out.select("*", *calendar_columns(F.col("datetime_local")))
    out = out.select("*", *cyclic_columns(F.col("hour"), F.col("month"), F.col("day_of_week")))
    ordered = FEATURE_TABLE_COLUMNS + ([TARGET] if with_target else []) + (["_ahead"] if full_horizon else [])
    return out.select(*ordered, *([BLOCK] if keep_blocks else []))


def _usable(c: str, dtype: str) -> Column:
    col = F.col(c)
    if dtype in ("double", "float"):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def training_set(silver: DataFrame, keys=SERIES_KEYS, require_all_columns: bool = False,
                 block_rows: int | None = DEFAULT_BLOCK_ROWS, full_horizon: bool = False,
                 keep_blocks: bool = False) -> DataFrame:
    """The model input: the 32 features and the next-24-row maximum of every complete row.

    Rows whose features or target are NULL or NaN are dropped; with
    ``require_all_columns`` every column counts, metadata included. With
    ``full_horizon`` the rows near the end of a series whose target sees fewer
    than 24 following rows are dropped too (off by default). ``keep_blocks``
    cuts long series into blocks and keeps each row's block number.
    """
    table = feature_table(silver, keys, True, block_rows, full_horizon, keep_blocks)
    if full_horizon:
        table = table.where(F.col("_ahead") == F.lit(HORIZON)).drop("_ahead")
    types = dict(table.dtypes)
    required = list(table.columns) if require_all_columns else MODEL_FEATURES + [TARGET]
    cond = None
    for c in required:
        part = _usable(c, types[c])
        cond = part if cond is None else cond & part
    out_keys = ["location_id", "parameter"]
    return table.where(cond).select(*out_keys, "sensor_id", "datetime_utc", "datetime_local",
                                    *MODEL_FEATURES, TARGET, *([BLOCK] if keep_blocks else []))


def feature_preview(training: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` training rows by series and time, a handful of columns."""
    ts = F.col("datetime_local")
    return (training
            .orderBy("location_id", "parameter", "datetime_utc", "sensor_id", "value")
            .limit(n)
            .select("location_id", "parameter", "datetime_local", "value",
                    F.hour(ts).alias("hour"), F.dayofweek(ts).alias("day_of_week"),
                    "lag_1h", "lag_24h", "rolling_mean_24h", TARGET))
