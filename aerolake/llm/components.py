"""Connected components of an edge table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.shared import settle


def components(edges: DataFrame) -> DataFrame:
    """Give every node of `edges` (columns a, b) the least node it is connected to.

    Returns id and component; any type that can be ordered will do. Each round
    every node takes the least label around it and then the label of that node,
    so the rounds needed grow with the logarithm of a component's width. The
    labels are written out each round.
    """
    both = settle(edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct(), "edges")
    labels = settle(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        heard = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("_heard"))
        taken = labels.join(heard, F.col("id") == F.col("a")).select(
            "id", F.col("component").alias("_old"), F.least("component", "_heard").alias("_new"))
        ahead = labels.select(F.col("id").alias("_new"), F.col("component").alias("_ahead"))
        moved = settle(taken.join(ahead, "_new").select(
            "id", F.least("_new", "_ahead").alias("component"), "_old"), "labels")
        labels = moved.select("id", "component")
        if moved.filter("component <> _old").isEmpty():
            return labels
