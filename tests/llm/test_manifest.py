"""Dataset manifests against a plain recursive tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from aerolake.llm.manifest import build_manifest, fold, path_digest, prove, row_digest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[i:i + 8]) for i in range(0, len(below), 8)])
    return levels


def siblings(levels: list[list[str]], rank: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        run = rank // 8 * 8
        found += level[run:rank] + level[rank + 1:run + 8]
        rank //= 8
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    # Groups of one, eight, nine and several hundred rows; missing ids, missing groups and repeated rows.
    sizes = {None: 1, "": 8, "a": 9, "b": 530, "é": 65}
    made = [(i, group, digest(f"{group}{i}"), "x") for group, n in sizes.items() for i in range(n)]
    made += [(None, "b", digest(f"none{i}"), "y") for i in range(3)] + [made[30]] * 2
    random.Random(1).shuffle(made)
    return made


def test_proofs_equal_those_of_a_plain_tree(spark, rows):
    frame = spark.createDataFrame(rows, "id long, lang string, leaf string, path string").repartition(4)
    manifest = build_manifest(frame, "leaf", group="lang", order="id")
    groups = {}
    for row_id, group, leaf, _ in rows:
        groups.setdefault(group, []).append((row_id is not None, row_id or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels_of([leaf for _, _, leaf in sorted(groups[g])]) for g in names}
    top = levels_of([trees[g][-1][0] for g in names])
    expected = []
    for i, g in enumerate(names):
        for rank, (known, row_id, leaf) in enumerate(sorted(groups[g])):
            expected.append((row_id if known else None, g, leaf, trees[g][-1][0],
                             digest(*siblings(trees[g], rank), *siblings(top, i)), top[-1][0]))
    proofs = prove(manifest)
    found = proofs.select("id", "lang", "leaf", "subroot", path_digest(F.col("path")), fold(F.col("leaf"), F.col("path")))
    assert manifest.root == top[-1][0]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))

    some = manifest.rows.filter("row.id % 50 = 7")
    part = prove(manifest, some).withColumn("root", fold(F.col("leaf"), F.col("path"))).collect()
    assert len(part) == some.count() > 5 and {r.root for r in part} == {manifest.root}


def test_one_row_and_none(spark):
    schema = "id long, lang string, leaf string"
    alone = build_manifest(spark.createDataFrame([(1, None, digest("x"))], schema), "leaf", "lang", "id")
    assert alone.root == digest("x") and [r.path for r in prove(alone).collect()] == [[]]
    none = build_manifest(spark.createDataFrame([], schema), "leaf", "lang", "id")
    assert none.root is None and prove(none).count() == 0


def test_row_digest_tells_values_apart(spark):
    frame = spark.createDataFrame([(12, "é", None), (1, "2é", None), (12, "é", "-"), (12, "é", "")], "a long, b string, c string")
    found = [r[0] for r in frame.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found[0] == digest("2:12", "2:é", "-") and len(set(found)) == 4
