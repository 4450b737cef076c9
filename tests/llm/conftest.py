"""Small made-up documents, odd ones among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string, _key string"


def sentence(seed: int, n: int) -> str:
    chooser = random.Random(seed)
    return " ".join("".join(chooser.choice(("ba", "ré", "to", "mi", "su")) for _ in range(chooser.randint(1, 4)))
                    for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    long, passage = sentence(1, 400), sentence(2, 60)
    near = long.split()
    near[200] = "changed"
    body = [long, long, " ".join(near), f"{sentence(3, 50)}\n{passage} {sentence(4, 20)}", f"{passage}\t{sentence(5, 90)}",
            None, "", " \n ", "one", "one", sentence(6, 12_000), "same " * 120, f"{passage} and {passage}"]
    rows = [(i, text, None if i % 5 == 4 else "en", None if i % 4 == 3 else f"s{i % 3}", "x", "y")
            for i, text in enumerate(body)]
    return rows + [rows[3], (None, sentence(7, 40), "en", "s1", None, None)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
