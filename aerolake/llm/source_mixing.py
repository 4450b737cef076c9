"""Mixing sources to target weights along a curriculum.

Training runs over positions from 0 to 1. Each source has a weight schedule over
them, linear between its start and end weight. The integral of a schedule is the
demand for the source's words up to a position. The documents of a source, laid
end to end in a fixed random order and repeated as often as needed, supply them.
Inverting the demand at the place where a document starts gives its training
position, and a range sort by position gives the training order.

Every sum that crosses documents is taken in two steps (per random slot, then
over slots), so no task holds a source, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.shared import WORD_PATTERN, settle, table, text_or_empty

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
#: A source's weight at the start of training relative to that at its end, repeating likewise.
SLOPES = (1.5, 1.0, 0.5)
SLOT_ROWS = 5_000


def share_out(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target size of each source (columns source, source_size): all sizes together, dealt out by weight.

    No target exceeds `max_repeats` times its source; what that leaves is dealt
    out again by weight until it is all placed. The level of that dealing is
    found directly: sources are sorted by max size over weight, and the first k
    are capped, where k is the least number for which the next one isn't.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sources.withColumn("_rank", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), F.col("_rank") % len(weights)))
    roof = F.col("source_size") * F.lit(max_repeats)
    up_to = Window.orderBy(roof / F.col("weight"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(roof).over(up_to), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0)))
    levels = weighted.withColumn("_open", F.when(level * F.col("weight") <= roof, level))
    # From the first source that isn't capped on, treating more of them as capped lowers the level.
    return levels.select("source", "source_size", "weight", "_rank", F.least(
        roof, F.col("weight") * F.max("_open").over(whole)).alias("target"))


def _position(demanded: Column, slope: Column) -> Column:
    """Where the integral of a schedule from `slope` to 2 - `slope` reaches a share of its total."""
    change = 1 - slope  # the weight at u is slope + 2 * change * u, its integral slope * u + change * u ** 2
    root = (F.sqrt(slope * slope + 4 * change * demanded) - slope) / (2 * change)
    return F.when(F.abs(change) < 1e-9, demanded).otherwise(root)


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS,
             slopes: tuple[float, ...] = SLOPES) -> DataFrame:
    """How often and where in training each document is used.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target (of its source), copies, taken (size times copies) and positions, one
    for each copy. A copy is taken if its middle lies before the source's
    target, so a source comes within half a document of it and no document is
    used more than `max_repeats` times, rounded up from a half.

    Null or empty texts have size 0 and are never taken. The order within a
    source hashes doc_id and text, so reruns agree; equal rows are
    interchangeable. A null source comes last.
    """
    return _plan(docs, weights, max_repeats, slopes).drop("order_key", "start")


def _order_key() -> Column:
    """Orders the documents of a source, and tells apart texts that share an id."""
    return F.xxhash64("doc_id", text_or_empty())


def _plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS,
          slopes: tuple[float, ...] = SLOPES) -> DataFrame:
    """The plan of `plan_mix`, with each row's `order_key` and its `start` among the words of its source."""
    text = text_or_empty()
    sizes = settle(docs.select(
        "doc_id", "source", F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
        _order_key().alias("_order")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    targets = share_out(sources.drop("_rows"), weights, max_repeats).withColumn(
        "slope", F.get(F.array(*map(F.lit, slopes)), F.col("_rank") % len(slopes)))
    facts = settle(targets.alias("t").join(
        sources.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select(
        F.col("t.source").alias("_source"), "t.source_size", "t.target", "t.slope",
        F.ceil(F.col("_rows") / SLOT_ROWS).alias("_slots")), "mix-targets")
    slotted = sizes.join(facts, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_slot", F.pmod("_order", "_slots"))
    slots = slotted.groupBy("_source", "_slot").agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("_source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.select(F.col("_source").alias("_s"), F.col("_slot").alias("_n"),
                          F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    in_slot = Window.partitionBy("_source", "_slot").orderBy("_order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = slotted.withColumn("_start", F.coalesce(F.sum("size").over(in_slot), F.lit(0))).join(
        starts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_slot") == F.col("_n"))).withColumn(
        "_start", F.col("_start") + F.col("_base"))
    # Copy k covers the words from start + k * source_size on.
    reach = (F.col("target") - F.col("_start") - F.col("size") / 2) / F.greatest("source_size", F.lit(1))
    copies = F.when(F.col("size") > 0, F.least(
        F.lit(int(max_repeats)), F.greatest(F.lit(0), F.ceil(reach)))).otherwise(F.lit(0)).cast("int")
    positions = F.transform(
        F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>")),
        lambda k: _position((F.col("_start") + k * F.col("source_size")) / F.col("target"), F.col("slope")))
    return placed.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"), positions.alias("positions"), F.col("_order").alias("order_key"),
        F.col("_start").alias("start"))


def _in_training_order(copies: DataFrame) -> DataFrame:
    """Range sort of copies by position; those without one come last."""
    order = F.col("position").asc_nulls_last(), F.col("order_key").asc()
    return copies.repartitionByRange(*order).sortWithinPartitions(*order)


def mix_in_order(docs: DataFrame, **options) -> DataFrame:
    """The plan of `plan_mix`, carried out: `copies`, `taken` and `places` are read off the training order.

    All copies are sorted by position and numbered from 0 on. `places` lists the numbers of a document's copies.
    """
    planned = _plan(docs, **options)
    row = ["doc_id", "source", "size", "source_size", "target", "order_key", "start"]
    # An id holds its partition above the lowest 33 bits, and below them the row's number there.
    numbered = settle(_in_training_order(planned.select(*row, F.explode_outer("positions").alias("position"))).withColumn(
        "_id", F.monotonically_increasing_id()), "training-order")
    part = F.shiftright("_id", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = numbered.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.when(F.col("position").isNotNull(), F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    found = numbered.withColumn("_part", part).join(F.broadcast(parts), "_part").withColumn("place", place).groupBy(*row).agg(
        F.count("place").cast("int").alias("copies"), F.sort_array(F.collect_list("position")).alias("positions"),
        F.sort_array(F.collect_list("place")).alias("places"), F.count("*").alias("_rows"))
    # Only equal rows without words share a start.
    alike = F.when(F.col("copies") > 0, F.lit(1)).otherwise(F.col("_rows"))
    return found.withColumn("_alike", F.explode(F.sequence(F.lit(1), alike))).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"),
        "positions", "places")


def curriculum(docs: DataFrame, **options) -> DataFrame:
    """The documents in training order: each as often as the mix takes it, sorted by position.

    Keeps the columns of `docs`. Rows are matched to the plan by doc_id, source and
    text, so rows without an id keep their own places. Rows that are equal in all
    three are each used as the first of them.
    """
    plan = _plan(docs, **options).groupBy("doc_id", "source", "order_key").agg(F.max("positions").alias("positions"))
    rows = docs.select("doc_id", "source", _order_key().alias("order_key"), F.struct("*").alias("document"))
    same = [rows[c].eqNullSafe(plan[c]) for c in ("doc_id", "source")]
    copies = rows.join(plan, [rows["order_key"] == plan["order_key"], *same]).select(
        "document", rows["order_key"], F.explode("positions").alias("position"))
    return _in_training_order(copies).select("document.*")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of a data folder's documents, with each one's places in the training order."""
    return mix_in_order(table(spark, data_dir, "documents"))
