"""Chronological splits, train-only scaling and error diagnostics of next-24-row peak forecasts.

Every step works per series, ``(location_id, parameter)``, in one distributed
plan; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.features import MODEL_FEATURES, SERIES_KEYS, TARGET, series_order, series_window
from aerolake.operators.segments import BLOCK, DEFAULT_BLOCK_ROWS, POS, SERIES_ROWS, longest_series, series_positions
from aerolake.operators.segments import with_series_facts

TRAIN_SHARE = 0.7
VAL_SHARE = 0.15
SPLITS = ("train", "val", "test")
HIST_BINS = 50
RANGE_EDGES = 10
TAIL_ROWS = 500
# Stand-in predictor for diagnostics without a model: the trailing 24-row maximum.
STAND_IN_PREDICTOR = "rolling_max_24h"
# What orders training rows that are equal in the series order.
TIE_BREAK = [c for c in MODEL_FEATURES + [TARGET] if c != "value"]


def numbered_rows(training: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Position 1..n of each row within its keys, in series order; ties go by their features and target."""
    w = series_window(keys)
    equal = w.rangeBetween(Window.currentRow, Window.currentRow)
    numbered = training.select("*", F.row_number().over(w).alias("_number"), F.rank().over(w).alias("_rank"),
                               F.count(F.lit(1)).over(equal).alias("_equal"))
    # Few rows are tied, and only those are gathered and compared.
    numbered = numbered.withColumn("_row", F.when(F.col("_equal") > 1, F.struct(*TIE_BREAK, "_number")))
    tied = numbered.select("*", F.collect_list("_row").over(equal).alias("_tied"))
    before = F.size(F.filter("_tied", lambda other: other < F.col("_row")))
    return tied.withColumn("position", (F.col("_rank") + before).cast("int")).select(*training.columns, "position")


def split_blocks(numbered: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """The temporal split of rows that are numbered within blocks of their series.

    Only the row counts of the blocks are shuffled; they tell how many rows of the series come before each block.
    """
    keys = list(keys)
    series = Window.partitionBy(*keys)
    counts = numbered.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    facts = counts.select(*keys, BLOCK, (F.sum("_n").over(series.orderBy(BLOCK)) - F.col("_n")).alias("_before"),
                          F.sum("_n").over(series).alias("series_rows"))
    placed = with_series_facts(numbered, F.broadcast(facts), [*keys, BLOCK])
    with_pos = placed.withColumn("position", (F.col("position") + F.col("_before")).cast("int")).drop("_before", BLOCK)
    return _labelled(with_pos)


def temporal_split(training: DataFrame, keys=SERIES_KEYS, block_rows: int = DEFAULT_BLOCK_ROWS,
                   gap_rows: int = 0, longest: int | None = None) -> DataFrame:
    """Position 1..n per series in time order, and its split.

    With ``a = floor(n * 0.7)`` and ``b = floor(n * 0.15)`` in double
    arithmetic, positions 1..a train, a+1..a+b validate and the rest test.
    A series longer than ``block_rows`` gets its positions from per-day
    numbering plus day offsets, so it is never sorted in a single task. Rows tied on the series order (repeated
    readings) are ordered further by their features and target, so positions
    are deterministic.

    `longest` is a bound on the length of a series; without it the series are
    counted first, which runs the plan of `training` once more.
    """
    if (longest_series(training, list(keys)) if longest is None else longest) <= block_rows:
        # The features come in series order, so only ties are left to order: no further shuffle or sort.
        whole = series_window(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        counted = training.withColumn("series_rows", F.count(F.lit(1)).over(whole))
        with_pos = numbered_rows(counted, keys).select(*training.columns, "position", "series_rows")
    else:
        positioned = series_positions(training, list(keys), series_order() + [F.col(c).asc() for c in TIE_BREAK])
        with_pos = (positioned.withColumn("position", F.col(POS).cast("int"))
                    .withColumn("series_rows", F.col(SERIES_ROWS)).drop(POS, SERIES_ROWS))
    return _labelled(with_pos, gap_rows)


def _labelled(with_pos: DataFrame, gap_rows: int = 0) -> DataFrame:
    """Rows with the split that their position in the series gives."""
    a = F.floor(F.col("series_rows").cast("double") * F.lit(TRAIN_SHARE))
    b = F.floor(F.col("series_rows").cast("double") * F.lit(VAL_SHARE))
    split = (F.when(F.col("position") <= a, F.lit("train"))
             .when(F.col("position") <= a + b, F.lit("val"))
             .otherwise(F.lit("test")))
    out = with_pos.withColumn("split", split)
    if gap_rows > 0:
        # Targets of the last train and val rows look into the next split; an
        # optional gap drops the first rows after each boundary.
        pos, gap = F.col("position"), F.lit(int(gap_rows))
        in_gap = ((pos > a) & (pos <= a + gap)) | ((pos > a + b) & (pos <= a + b + gap))
        out = out.where(~in_gap)
    return out


def split_profile(split: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    return split.groupBy(*keys, "split").agg(F.count(F.lit(1)).alias("n_rows"),
                                              F.min("datetime_utc").alias("first_utc"),
                                              F.max("datetime_utc").alias("last_utc"))


def scaler_fit(split: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """One row: each feature's minimum and maximum over all 'train' rows (all series together)."""
    train = split.where(F.col("split") == F.lit("train"))
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.min(x).alias(f"{f}__lo"), F.max(x).alias(f"{f}__hi")]
    return train.agg(*aggs)


def scaler_statistics(fit: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """The fitted scaling table: feature, lo, hi and span (1 when lo equals hi)."""
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__lo").alias("lo"), F.col(f"{f}__hi").alias("hi"))
            for f in features]
    stats = fit.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
    span = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    return stats.withColumn("span", span)


def scaled_expression(feature: str, lo: float | Column, span: float | Column) -> Column:
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    span_c = span if isinstance(span, Column) else F.lit(float(span))
    return (F.col(feature).cast("double") - lo_c) / span_c


def minmax_scale(split: DataFrame, keys=SERIES_KEYS, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Every row scaled by the train-only range; no clipping; the target stays raw.

    The fitted ranges are one row, attached to every row by a broadcast join
    on a constant key.
    """
    fit = scaler_fit(split, features).withColumn("_one", F.lit(1))
    joined = split.withColumn("_one", F.lit(1)).join(F.broadcast(fit), "_one")
    cols = []
    for f in features:
        lo, hi = F.col(f"{f}__lo"), F.col(f"{f}__hi")
        span = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
        cols.append(scaled_expression(f, lo, span).alias(f))
    return joined.select(*keys, "position", "split", *cols, TARGET)


def with_stand_in(split: DataFrame) -> DataFrame:
    """Test rows with ``actual`` (the target) and ``predicted`` (the trailing 24-row maximum)."""
    return (split.where(F.col("split") == F.lit("test"))
            .withColumn("actual", F.col(TARGET)).withColumn("predicted", F.col(STAND_IN_PREDICTOR)))


def error_metrics(scored: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per group: n_test, MAE, RMSE, R², MAPE over non-zero actuals, and the count of zero actuals.

    R² is ``1 - SSres/SStot`` with SStot around the group's mean actual; when
    SStot is 0 it is 1 if every prediction is exact, else 0.
    """
    keys = list(keys)
    err = F.col("actual") - F.col("predicted")
    nonzero = F.col("actual") != F.lit(0.0)
    ss_res = F.sum(err * err)
    # The mean of equal values need not equal them, so a constant series is told by its range.
    constant = F.min("actual") == F.max("actual")
    ss_tot = F.when(constant, F.lit(0.0)).otherwise(F.var_pop("actual") * F.count("actual"))
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(err)).alias("test_mae"),
        F.sqrt(F.avg(err * err)).alias("test_rmse"),
        ss_res.alias("_ss_res"), ss_tot.alias("_ss_tot"),
        (F.avg(F.when(nonzero, F.abs(err) / F.abs(F.col("actual")))) * F.lit(100.0)).alias("test_mape"),
        F.count_if(~nonzero).alias("zero_actuals"),
    )
    r2 = (F.when(F.col("_ss_tot") == F.lit(0.0),
                 F.when(F.col("_ss_res") == F.lit(0.0), F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("_ss_res") / F.col("_ss_tot")))
    return agg.select(*keys, "n_test", "test_mae", "test_rmse", r2.alias("test_r2"), "test_mape", "zero_actuals")


def forecast_metrics(split: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    return error_metrics(with_stand_in(split), keys)


def residuals(split: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Every test row's actual, predicted and residual, with the series' mean residual."""
    test = with_stand_in(split).withColumn("residual", F.col("actual") - F.col("predicted"))
    means = test.groupBy(*keys).agg(F.avg("residual").alias("mean_residual"))
    return with_series_facts(test, means, list(keys)).select(*keys, "position", "datetime_utc", "actual", "predicted",
                                               "residual", "mean_residual")


def _bin_of(x: Column, lo: Column, width: Column, n_bins: int) -> Column:
    """1-based equal-width bin of ``x`` with edges ``lo + i*width``, checked against the edges themselves."""
    guess = F.floor((x - lo) / width).cast("int") + F.lit(1)
    low_edge = lo + (guess - F.lit(1)).cast("double") * width
    high_edge = lo + guess.cast("double") * width
    fixed = (F.when(x < low_edge, guess - F.lit(1))
             .when(x >= high_edge, guess + F.lit(1))
             .otherwise(guess))
    return F.least(F.greatest(fixed, F.lit(1)), F.lit(n_bins))


def residual_histogram(split: DataFrame, keys=SERIES_KEYS, n_bins: int = HIST_BINS) -> DataFrame:
    """A 50-bin histogram of each series' test residuals; empty bins count 0, the last bin holds the maximum."""
    keys = list(keys)
    test = with_stand_in(split).withColumn("residual", F.col("actual") - F.col("predicted"))
    rng = test.groupBy(*keys).agg(F.min("residual").alias("rmin"), F.max("residual").alias("rmax"))
    same = F.col("rmin") == F.col("rmax")
    rng = rng.select(*keys,
                     F.when(same, F.col("rmin") - F.lit(0.5)).otherwise(F.col("rmin")).alias("lo"),
                     F.when(same, F.col("rmax") + F.lit(0.5)).otherwise(F.col("rmax")).alias("hi"))
    rng = rng.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(n_bins)))
    counts = (with_series_facts(test, rng, keys)
              .withColumn("bin", _bin_of(F.col("residual"), F.col("lo"), F.col("width"), n_bins))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count")))
    bins = rng.select(*keys, "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    return (with_series_facts(bins, counts, keys + ["bin"], "left")
            .select(*keys, F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - F.lit(1)).cast("double") * F.col("width")).alias("bin_low"),
                    (F.col("lo") + F.col("bin").cast("double") * F.col("width")).alias("bin_high"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def error_by_range(split: DataFrame, keys=SERIES_KEYS, n_edges: int = RANGE_EDGES) -> DataFrame:
    """MAE by range of the actual value: ``n_edges`` equal edges from min to max give ``n_edges - 1`` bins.

    Bin i holds ``e(i-1) <= actual < e(i)``, so rows equal to the maximum fall
    in no bin; empty bins report n_rows 0 and NULL mae.
    """
    keys = list(keys)
    n_bins = n_edges - 1
    test = with_stand_in(split).withColumn("abs_err", F.abs(F.col("actual") - F.col("predicted")))
    rng = (test.groupBy(*keys).agg(F.min("actual").alias("lo"), F.max("actual").alias("hi"))
           .withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(n_bins))))
    binned = (with_series_facts(test, rng, keys)
              .where((F.col("actual") < F.col("hi")) & (F.col("step") > F.lit(0.0)))
              .withColumn("bin", _bin_of(F.col("actual"), F.col("lo"), F.col("step"), n_bins)))
    per_bin = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("abs_err").alias("mae"))
    bins = rng.select(*keys, "lo", "hi", "step", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    low = F.col("lo") + (F.col("bin") - F.lit(1)).cast("double") * F.col("step")
    # The last edge is the maximum itself, as an evenly spaced range from min to max ends there.
    high = F.when(F.col("bin") == F.lit(n_bins), F.col("hi")).otherwise(
        F.col("lo") + F.col("bin").cast("double") * F.col("step"))
    return (with_series_facts(bins, per_bin, keys + ["bin"], "left")
            .select(*keys, F.col("bin").cast("int").alias("bin"), ((low + high) / F.lit(2.0)).alias("center"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"), "mae"))


def prediction_tail(split: DataFrame, keys=SERIES_KEYS, n: int = TAIL_ROWS) -> DataFrame:
    """The last ``min(n, n_test)`` test rows of each series.

    Test rows hold the last positions of a series, so the tail is simply
    ``position > series_rows - n``; no extra window or sort is needed.
    """
    test = with_stand_in(split)
    return (test.where(F.col("position") > F.col("series_rows") - F.lit(n))
            .select(*keys, "position", "datetime_utc", "actual", "predicted"))
