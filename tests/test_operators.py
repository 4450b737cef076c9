"""Summaries, features, splits and diagnostics on small made-up series."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from aerolake.operators import evaluation, features
from aerolake.schemas import SILVER_COLUMNS

T0 = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
SILVER_DDL = ("datetime_utc timestamp, datetime_local timestamp_ntz, value double, unit string, parameter string, "
              "location_id bigint, location_name string, city string, country_code string, latitude double, "
              "longitude double, timezone string, sensor_id bigint, sensor_name string, "
              "parameter_display_name string, percent_coverage double")


def silver_rows(spark, values, location_id=1, parameter="o3", sensor_id=10, name="Site", start=T0):
    rows = []
    for i, v in enumerate(values):
        t = start + dt.timedelta(hours=i)
        rows.append((t, t.replace(tzinfo=None), float(v), "µg/m³", parameter, location_id, name, "City", "IT",
                     45.0, 7.0, "Europe/Rome", sensor_id, "o3 µg/m³", "O3", 90.0))
    return spark.createDataFrame(rows, SILVER_DDL)


def _by_time(df, col):
    return [r[col] for r in df.orderBy("datetime_utc").collect()]


def test_target_and_rates(spark):
    assert _by_time(features.forecast_target(silver_rows(spark, [5, 3, 4])), "target_max_next_24h") == [4.0, 4.0, None]
    rates = features.rate_of_change(silver_rows(spark, [0, 5, 10]))
    assert _by_time(rates, "rate_change_1h") == [None, None, 1.0]


def test_rolling_frames_and_lags(spark):
    df = silver_rows(spark, [1, 2, 3, 4])
    roll = features.rolling_features(df)
    assert _by_time(roll, "rolling_mean_3h") == [1.0, 1.5, 2.0, 3.0]
    assert _by_time(roll, "rolling_std_12h")[0] is None
    lags = features.lag_features(df)
    assert _by_time(lags, "lag_2h") == [None, None, 1.0, 2.0]


def test_training_set_needs_170_rows(spark):
    for n, want in ((169, 0), (170, 1), (200, 31)):
        values = [1 + (i % 7) for i in range(n)]
        assert features.training_set(silver_rows(spark, values)).count() == want


def test_series_do_not_mix(spark):
    a = silver_rows(spark, [1, 2, 3], parameter="o3")
    b = silver_rows(spark, [100, 200, 300], parameter="no2", sensor_id=11)
    lags = features.lag_features(a.unionByName(b)).where(F.col("parameter") == "o3")
    assert _by_time(lags, "lag_1h") == [None, 1.0, 2.0]


def _split_frame(spark, n):
    values = [1 + (i % 5) for i in range(n + 169)]
    training = features.training_set(silver_rows(spark, values))
    return evaluation.temporal_split(training)


def test_temporal_split_sizes(spark):
    for n, want in ((100, {"train": 70, "val": 15, "test": 15}), (90, {"train": 62, "val": 13, "test": 15})):
        split = _split_frame(spark, n)
        counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
        assert counts == want
        bounds = {r.split: (r.lo, r.hi) for r in split.groupBy("split").agg(
            F.min("position").alias("lo"), F.max("position").alias("hi")).collect()}
        assert bounds["train"][1] < bounds["val"][0] <= bounds["val"][1] < bounds["test"][0]


def test_minmax_scale_examples(spark):
    rows = [(1, "p", 1, "train", 1.0, 5.0), (1, "p", 2, "train", 3.0, 5.0), (1, "p", 3, "test", 7.0, 6.0)]
    df = spark.createDataFrame(rows, "location_id bigint, parameter string, position int, split string, a double, "
                                     "b double").withColumn(features.TARGET, F.lit(1.0))
    got = {r.position: (r.a, r.b) for r in evaluation.minmax_scale(df, features=["a", "b"]).collect()}
    assert got[3] == (3.0, 1.0) and got[1] == (0.0, 0.0)


def _test_rows(spark, actuals, predicted=None):
    predicted = predicted if predicted is not None else [0.0] * len(actuals)
    rows = [(1, "p", i + 1, len(actuals), "test", float(a), float(p), T0) for i, (a, p) in
            enumerate(zip(actuals, predicted))]
    return spark.createDataFrame(rows, f"location_id bigint, parameter string, position int, series_rows bigint, "
                                       f"split string, {features.TARGET} double, rolling_max_24h double, "
                                       f"datetime_utc timestamp")


def test_error_by_range_leaves_out_the_maximum(spark):
    out = evaluation.error_by_range(_test_rows(spark, range(10))).orderBy("bin").collect()
    assert [r.bin for r in out] == list(range(1, 10))
    assert [r.n_rows for r in out] == [1] * 9
    assert out[0].center == 0.5


def test_residual_histogram_counts_everything(spark):
    out = evaluation.residual_histogram(_test_rows(spark, [0, 1, 2, 2, 5, 10])).collect()
    assert len(out) == 50 and sum(r["count"] for r in out) == 6
    assert [r["count"] for r in out if r.bin == 50] == [1]
    single = evaluation.residual_histogram(_test_rows(spark, [3, 3])).collect()
    assert sum(r["count"] for r in single) == 2 and min(r.bin_low for r in single) == 2.5


def test_metrics_and_tail(spark):
    df = _test_rows(spark, [0, 2, 4], [1, 2, 3])
    m = evaluation.forecast_metrics(df).first()
    assert m.n_test == 3 and m.zero_actuals == 1
    assert abs(m.test_mae - 2 / 3) < 1e-12 and abs(m.test_mape - 100 * 0.25 / 2) < 1e-12
    assert evaluation.prediction_tail(df, n=2).count() == 2


def test_silver_columns_constant():
    assert len(SILVER_COLUMNS) == 16


def test_block_windows_equal_whole_series_windows(spark, sf0001):
    from aerolake.plans.common import silver_readings

    silver = silver_readings(spark, sf0001)
    blocked = features.feature_table(silver, with_target=True, block_rows=170)
    whole = features.feature_table(silver, with_target=True, block_rows=None)
    assert blocked.count() == whole.count()
    assert blocked.exceptAll(whole).count() == 0


def test_block_windows_on_a_long_made_up_series(spark):
    values = [((i * 37) % 101) / 3.0 for i in range(2000)]
    silver = silver_rows(spark, values)
    blocked = features.feature_table(silver, with_target=True, block_rows=180)
    whole = features.feature_table(silver, with_target=True, block_rows=None)
    assert blocked.exceptAll(whole).count() == 0 and blocked.count() == 2000


def test_readings_of_long_series_are_shuffled_once(spark):
    table = features.feature_table(silver_rows(spark, [float(i % 31 + 1) for i in range(600)]), block_rows=180)
    # Two exchanges count the days, one brings the readings to their blocks.
    assert table._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3


def test_blocks_of_a_long_series_split_like_one_window(spark):
    # Made-up readings: one series of uneven days, with every 50th reading repeated, and one that is short.
    values = [((i * 13) % 29) + 1.0 for i in range(900)]
    long = silver_rows(spark, values).where("dayofyear(datetime_utc) % 5 > 0 OR hour(datetime_utc) = 3")
    long = long.union(long.where("value = 7"))
    silver = long.union(silver_rows(spark, values[:200], location_id=2, parameter="no2")).withColumn(
        "parameter", F.when(F.col("parameter") == "o3", F.col("parameter")))
    blocked = features.training_set(silver, block_rows=180, keep_blocks=True)
    assert blocked.select("location_id", "_block").distinct().count() > 3
    numbered = evaluation.numbered_rows(blocked, [*features.SERIES_KEYS, "_block"])
    # Two exchanges count the days, one brings the readings to their blocks; numbering needs none.
    assert numbered._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    split = evaluation.split_blocks(numbered)
    whole = evaluation.temporal_split(features.training_set(silver, block_rows=None))
    assert split.count() == whole.count() > 600
    assert split.select(whole.columns).exceptAll(whole).count() == 0


def test_split_positions_by_day_equal_one_window(spark):
    values = [((i * 13) % 29) + 1.0 for i in range(900)]
    training = features.training_set(silver_rows(spark, values))
    by_day = evaluation.temporal_split(training, block_rows=10).select("position", "datetime_utc", "split")
    whole = evaluation.temporal_split(training).select("position", "datetime_utc", "split")
    assert by_day.exceptAll(whole).count() == 0 and by_day.count() == whole.count()


def test_split_needs_no_shuffle_of_its_own_and_orders_ties(spark):
    # Every reading comes twice, so each pair of rows is told apart by its features alone.
    values = [float((i // 2 * 13) % 29 + 1) for i in range(600)]
    silver = silver_rows(spark, values).withColumn("datetime_utc", F.date_trunc("day", "datetime_utc"))
    training = features.training_set(silver, block_rows=None)
    split = evaluation.temporal_split(training, longest=600)
    assert split._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    stored = training.localCheckpoint()
    columns = ["datetime_utc", "sensor_id", "value", *[c for c in features.MODEL_FEATURES if c != "value"], features.TARGET]
    expected = sorted(tuple(r[c] for c in columns) for r in stored.collect())
    found = evaluation.temporal_split(stored, longest=600).orderBy("position").collect()
    assert [tuple(r[c] for c in columns) for r in found] == expected
    assert [r.position for r in found] == list(range(1, len(expected) + 1))


def test_full_horizon_and_gap_rows(spark):
    values = [1 + (i % 7) for i in range(300)]
    silver = silver_rows(spark, values)
    assert features.training_set(silver).count() == 131
    assert features.training_set(silver, full_horizon=True).count() == 131 - 23
    training = features.training_set(silver)
    gapped = evaluation.temporal_split(training, gap_rows=5)
    counts = {r.split: r["count"] for r in gapped.groupBy("split").count().collect()}
    assert counts == {"train": 91, "val": 14, "test": 16}


def test_feature_window_needs_one_shuffle(spark, sf0001):
    from aerolake.plans.common import silver_readings

    table = features.feature_table(silver_readings(spark, sf0001), with_target=True)
    plan = table._jdf.queryExecution().executedPlan().toString()
    # Broadcast exchanges feed the metadata join; one hash exchange feeds all 38 window columns.
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Window [") == 1


def test_split_passes_over_the_features_twice(spark, sf0001):
    from aerolake.operators.evaluation import temporal_split
    from aerolake.plans.common import silver_readings

    split = temporal_split(features.training_set(silver_readings(spark, sf0001)), longest=1)
    plan = split._jdf.queryExecution().executedPlan().toString()
    # One window makes the features, one counts and numbers the rows, one compares those that are tied.
    assert plan.count("Window [") == 3
    assert plan.count("Exchange hashpartitioning") == 1


def test_hot_keys_join_apart_with_the_same_result(spark, sf0001):
    from aerolake.operators.enrich import enrich_measurements, sensor_metadata
    from aerolake.plans.common import landing

    land = landing(spark, sf0001)
    meta = sensor_metadata(land.locations, land.sensors)
    split = enrich_measurements(land.measurements, meta, max_broadcast_rows=0)
    plain = enrich_measurements(land.measurements, meta)
    assert split.count() == plain.count()
    assert split.exceptAll(plain).count() == 0
    from aerolake.operators.joins import lookup_join

    facts = land.measurements.select("sensor_id", "value")
    dim = meta.select("sensor_id", "location_id")
    hot_split = lookup_join(facts, dim, "sensor_id", "left", max_broadcast_rows=0, hot_key_rows=200)
    assert hot_split.exceptAll(facts.join(dim, "sensor_id", "left")).count() == 0
    assert hot_split.count() == facts.join(dim, "sensor_id", "left").count()
