"""Row positions and bounded row-frame windows over series of any length.

A window partitioned by series alone puts a whole series in one task; a site
that holds a large share of all readings then becomes one huge task. Here a
long series is cut between days into blocks of about ``block_rows`` rows, and
each block borrows the days its frames reach into from its neighbours:

1. rows are counted per series and UTC day (a partial aggregate), and windows
   over those small counts give each day its block and the blocks that borrow it;
2. the days of long series are broadcast to the rows, which are then shuffled
   once, by series and block;
3. row-frame window functions run per ``(series, block)`` in series order, and
   only each block's own rows are kept.

Days are never split, so rows with equal times stay together and every frame
equals that of one window over the whole series. Callers first measure the
longest series and use the plain per-series window when no series is longer
than one block.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"
SERIES_ROWS = "_series_rows"
BLOCK = "_block"
OWN = "_own"
DEFAULT_BLOCK_ROWS = 500_000


def longest_series(rows: DataFrame, keys: list[str]) -> int:
    """Row count of the longest series (a partial aggregate over the key columns only)."""
    top = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    return int(top or 0)


def _plain_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """NULL-free stand-ins for the series keys: a NULL flag and a defaulted value per key.

    Plain equality on these equals NULL-safe equality on the keys, so the
    numbering window and the offset join can share one hash partitioning.
    """
    types = dict(df.dtypes)
    cols, names = [], []
    for i, k in enumerate(keys):
        default = F.lit("") if types[k] == "string" else F.lit(0).cast(types[k])
        cols += [F.col(k).isNull().alias(f"_kz{i}"), F.coalesce(F.col(k), default).alias(f"_kv{i}")]
        names += [f"_kz{i}", f"_kv{i}"]
    return df.select("*", *cols), names


def series_positions(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Add ``_pos`` (1-based position in the series) and ``_series_rows`` without a per-series sort."""
    plain, pkeys = _plain_keys(rows.withColumn("_day", F.unix_date(F.to_date(F.col("datetime_utc")))), keys)
    by_day = Window.partitionBy(*pkeys, "_day")
    numbered = plain.select("*", F.row_number().over(by_day.orderBy(*order)).alias("_local"))
    # Counts per series-day are a partial aggregate over narrow rows: a small shuffle.
    days = plain.groupBy(*pkeys, "_day").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*pkeys).orderBy("_day")
    offsets = days.select(
        *pkeys, "_day",
        F.coalesce(F.sum("_n").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy(*pkeys)).alias(SERIES_ROWS))
    joined = numbered.join(offsets, [*pkeys, "_day"])
    return (joined.withColumn(POS, F.col("_start") + F.col("_local"))
            .drop("_day", "_local", "_start", *pkeys))


def with_series_facts(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join rows to facts about their series; a NULL key matches a NULL key."""
    renamed = facts.withColumnsRenamed({k: f"_series_{k}" for k in keys})
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_series_{k}")) for k in keys))
    return rows.join(renamed, same, how).drop(*(f"_series_{k}" for k in keys))


def day_blocks(dated: DataFrame, keys: list[str], history: int, horizon: int, block_rows: int) -> DataFrame:
    """For each day of a series longer than ``block_rows``: every block that needs its rows, and whether it owns them."""
    series = Window.partitionBy(*keys)
    days = dated.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"))
    days = days.select("*", F.sum("_n").over(series.orderBy("_day")).alias("_end"), F.sum("_n").over(series).alias("_all"))
    days = days.where(F.col("_all") > F.lit(block_rows)).withColumn("_start", F.col("_end") - F.col("_n"))
    days = days.withColumn(BLOCK, F.floor(F.col("_start") / F.lit(block_rows)).cast("long"))
    block = Window.partitionBy(*keys, BLOCK)
    days = days.select("*", F.min("_start").over(block).alias("_from"), F.max("_end").over(block).alias("_to"))
    blocks = F.collect_set(F.struct(F.col(BLOCK).alias("b"), F.col("_from").alias("from"), F.col("_to").alias("to"))).over(series)
    days = days.withColumn("_blocks", blocks)
    needed = F.filter("_blocks", lambda b: (F.col("_start") < b["to"] + F.lit(horizon)) & (F.col("_end") > b["from"] - F.lit(history)))
    return days.select(*keys, "_day", F.transform(
        needed, lambda b: F.struct(b["b"].alias("b"), (b["b"] == F.col(BLOCK)).alias("own"))).alias("_copies"))


def halo_blocks(rows: DataFrame, keys: list[str], history: int, horizon: int,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Assign blocks and add the neighbour copies each block's frames need; ``_own`` marks original rows."""
    dated = rows.withColumn("_day", F.unix_date(F.to_date(F.col("datetime_utc"))))
    days = F.broadcast(day_blocks(dated, keys, history, horizon, block_rows))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("b"), F.lit(True).alias("own")))
    placed = with_series_facts(dated, days, [*keys, "_day"], "left")
    return (placed.withColumn("_copy", F.explode(F.coalesce("_copies", whole)))
            .withColumn(BLOCK, F.col("_copy.b")).withColumn(OWN, F.col("_copy.own")).drop("_copy", "_copies", "_day"))
