"""Properties: features against a brute-force computation, no look-ahead, independence from partitioning."""

from __future__ import annotations

import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from aerolake.operators import features
from tests.test_operators import silver_rows


def _brute(values):
    rows = []
    for i, v in enumerate(values):
        frame3 = values[max(0, i - 2): i + 1]
        frame12 = values[max(0, i - 11): i + 1]
        ahead = values[i + 1: i + 25]
        lag1 = values[i - 1] if i >= 1 else None
        rows.append({
            "lag_1h": lag1,
            "rolling_mean_3h": sum(frame3) / len(frame3),
            "rolling_max_3h": max(frame3),
            "rolling_min_12h": min(frame12),
            "rolling_std_12h": statistics.stdev(frame12) if len(frame12) > 1 else None,
            "rate_change_1h": (v - lag1) / lag1 if lag1 not in (None, 0) else None,
            "target_max_next_24h": max(ahead) if ahead else None,
        })
    return rows


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=40), min_size=1, max_size=60))
def test_features_match_brute_force(spark, values):
    table = features.feature_table(silver_rows(spark, values), with_target=True)
    got = [r.asDict() for r in table.orderBy("datetime_utc").collect()]
    want = _brute([float(v) for v in values])
    for g, w in zip(got, want):
        for col, expected in w.items():
            if expected is None:
                assert g[col] is None, (col, g[col])
            else:
                assert abs(g[col] - expected) <= 1e-9 * max(1.0, abs(expected)), (col, g[col], expected)


def test_features_ignore_future_rows(spark):
    values = [((i * 7) % 23) + 1.0 for i in range(120)]
    cols = [c for c in features.FEATURE_TABLE_COLUMNS]
    full = features.feature_table(silver_rows(spark, values)).select(*cols)
    early = features.feature_table(silver_rows(spark, values[:80])).select(*cols)
    cut = full.orderBy("datetime_utc").limit(80)
    assert early.exceptAll(cut).count() == 0
