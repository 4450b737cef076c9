"""A manifest of a dataset whose root digest proves every row.

Each row is a leaf digest. Leaves are ordered within their group (such as a
language), and runs of `FANOUT` neighbours become the digest of their digests until
one is left. The groups' digests are joined likewise into the root. Every inner node
is a record, found by its own digest, of its children. Equal subtrees are stored once,
and whoever knows the root can check all that is read below it.

A proof of a row is found from the root down. The digits of its rank say which child
to follow at each node, and the other children are collected. Requests travel together
until their digits part, so a level has as many rows as nodes on the way. The collected
segments, reversed, lead from the leaf to the root.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.shared import settle

FANOUT = 8
PATH = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the values of a row.

    Each value is `-` if null, else its number of UTF-8 bytes, a colon and the value as text.
    """
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Tree(NamedTuple):
    """`levels`: digest and children of the inner nodes, lowest first; `roots`: tree, depth and digest."""

    levels: list[DataFrame]
    roots: DataFrame


class Manifest(NamedTuple):
    """`rows`: the given rows with their `tree` and `rank`; `root`: the root digest, None without rows."""

    rows: DataFrame
    trees: Tree
    top: Tree
    root: str | None


def _depth(size: Column) -> Column:
    """Levels above the leaves: the number of digits that the last rank takes."""
    return F.when(size > 1, F.length(F.conv((size - 1).cast("string"), 10, FANOUT))).otherwise(0)


def _grow(leaves: DataFrame) -> Tree:
    """Join leaves (tree, rank, depth, digest) level by level, each stored before the next."""
    nodes, levels = leaves, []
    roots = nodes.filter("depth = 0")
    for height in range(1, (leaves.agg(F.max("depth")).first()[0] or 0) + 1):
        child = F.struct(F.col("rank").alias("place"), "digest")
        nodes = settle(nodes.filter(F.col("depth") >= height).groupBy(
            "tree", F.expr(f"rank DIV {FANOUT}").alias("rank"), "depth").agg(
            F.array_sort(F.collect_list(child))["digest"].alias("children")).withColumn(
            "digest", F.sha2(F.array_join("children", ""), 256)), "manifest-level")
        levels.append(nodes.select("digest", "children").dropDuplicates(["digest"]))
        roots = roots.unionByName(nodes.filter(F.col("depth") == height).drop("children"))
    return Tree(levels, settle(roots.drop("rank"), "manifest-roots"))


def build_manifest(rows: DataFrame, leaf: str, group: str, order: str) -> Manifest:
    """Build the manifest of `rows`, which hold their own digests in the column `leaf`.

    Groups are ordered by name (null first, then by bytes), rows by `order` (null
    first), then by their digests. Repeated rows are leaves of their own. Ranks come
    from a range sort, so a group may be of any size.
    """
    sort = [F.col("group").asc_nulls_first(), F.col("row")[order].asc_nulls_first(), F.col("digest")]
    named = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(leaf).alias("digest"))
    # A place's upper bits are the sorted partition, its lower 33 the row's place there.
    stored = settle(named.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn(
        "place", F.monotonically_increasing_id()), "manifest-rows")
    part = F.shiftright("place", 33)
    held = settle(stored.groupBy("group", part.alias("part")).agg(
        F.count("*").alias("n"), F.min("place").alias("first")), "manifest-parts")
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = held.groupBy("group").agg(F.sum("n").alias("size")).select(
        F.col("group").alias("name"), _depth(F.col("size")).alias("depth"),
        (F.row_number().over(Window.orderBy(F.col("group").asc_nulls_first())) - 1).cast("long").alias("tree"))
    shifts = held.withColumn("shift", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).join(
        sizes, F.col("group").eqNullSafe(F.col("name"))).select("name", "part", "shift", "depth", "tree")
    placed = stored.join(shifts, (part == F.col("part")) & F.col("group").eqNullSafe(F.col("name"))).select(
        "row", "digest", "tree", "depth", (F.col("place") + F.col("shift")).alias("rank"))
    trees = _grow(placed.drop("row"))
    n_trees = F.count("*").over(Window.partitionBy())
    top = _grow(trees.roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), "digest",
                                   _depth(n_trees).alias("depth")))
    root = top.roots.first()
    return Manifest(placed, trees, top, root and root["digest"])


def _descend(requests: DataFrame, tree: Tree, starts: DataFrame) -> DataFrame:
    """Follow requests (row, tree, rank) from the roots of their trees.

    `starts` holds tree, depth, digest and the path that led to each root. Returns row and path.
    """
    row, path = F.col("row"), F.col("path")
    ways = requests.select("tree", "rank").distinct()
    at = None
    for height in range(len(tree.levels), -1, -1):
        here = starts.filter(F.col("depth") == height).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path")
        if height:
            wanted = ways.select("tree", F.expr(f"rank DIV {FANOUT ** height}").alias("rank")).distinct()
        else:
            wanted = requests.select("row", "tree", "rank")
        arrived = wanted.join(here, ["tree", "rank"])
        if at is not None:
            nodes = at.join(tree.levels[height], "digest").select(
                F.col("tree").alias("_tree"), F.col("rank").alias("_rank"), "children", "path")
            digit = F.pmod("rank", F.lit(FANOUT)).cast("int")
            others = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                              F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("after"))
            followed = wanted.join(nodes, (F.col("tree") == F.col("_tree")) & (
                F.expr(f"rank DIV {FANOUT}") == F.col("_rank"))).select(
                *wanted.columns, F.get("children", digit).alias("digest"), F.concat("path", F.array(others)).alias("path"))
            arrived = arrived.unionByName(followed)
        at = arrived
    return at.select(row, path)


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The columns of the requested rows (all by default), with `subroot` and `path` from the leaf to the root.

    `requests` are rows of `manifest.rows`. A path's segments hold the digests before and after the one that came
    up from below. Columns of the rows with these two names are replaced.
    """
    groups = manifest.trees.roots.select(F.struct("tree", "depth", "digest").alias("row"),
                                         F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"))
    start = manifest.top.roots.withColumn("path", F.array().cast(PATH))
    starts = settle(_descend(groups, manifest.top, start).select("row.*", "path"), "manifest-starts")
    asked = (manifest.rows if requests is None else requests).select("row", "tree", "rank")
    subroots = starts.select(F.col("tree"), F.col("digest").alias("subroot"))
    found = _descend(asked.join(subroots, "tree").select(F.struct("row", "subroot").alias("row"), "tree", "rank"),
                     manifest.trees, starts)
    columns = [c for c in manifest.rows.schema["row"].dataType.names if c not in ("subroot", "path")]
    return found.select(*[F.col("row.row")[c].alias(c) for c in columns], F.col("row.subroot").alias("subroot"),
                        F.reverse("path").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root digest that a leaf and its path give."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)
