"""Joins of large fact tables to dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task. Metadata rows are a few hundred
# bytes, so this bounds the broadcast to roughly 100 MB.
MAX_BROADCAST_ROWS = 300_000
# A key with more fact rows than this is joined apart from the others.
HOT_KEY_ROWS = 5_000_000


def lookup_join(facts: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left",
                max_broadcast_rows: int = MAX_BROADCAST_ROWS, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Join facts to a dimension without letting one hot key dominate a task.

    The dimension's row count is checked first (a cheap job over a small
    table). Within the bound it is broadcast, so the facts are never shuffled.
    Beyond it, the keys holding more than ``hot_key_rows`` facts are found with
    a partial aggregate over the key columns; there are at most
    ``total / hot_key_rows`` of them, so they and their dimension rows are
    broadcast and their facts join without a shuffle, while all other keys
    take a shuffle join (where adaptive execution still splits any skewed
    partition).
    """
    keys = [on] if isinstance(on, str) else list(on)
    if facts.isStreaming and dim.limit(max_broadcast_rows + 1).count() > max_broadcast_rows:
        # A stream can't be aggregated twice to look for hot keys; each micro-batch is shuffled instead.
        return facts.join(dim, keys, how)
    if max_broadcast_rows > 0 and dim.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return facts.join(F.broadcast(dim), keys, how)
    hot = (facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
           .where(F.col("_rows") > F.lit(hot_key_rows)).select(*keys))
    hot = hot.checkpoint() if hot.sparkSession.sparkContext.getCheckpointDir() else hot.persist()
    if hot.isEmpty():
        return facts.join(dim, keys, how)
    hot_b = F.broadcast(hot)
    hot_dim = dim.join(hot_b, keys, "left_semi")
    hot_facts = facts.join(hot_b, keys, "left_semi").join(F.broadcast(hot_dim), keys, how)
    cold_facts = facts.join(hot_b, keys, "left_anti").join(dim.join(hot_b, keys, "left_anti"), keys, how)
    return hot_facts.unionByName(cold_facts)
