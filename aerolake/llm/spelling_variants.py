"""Groups spellings of a word: frequent words and the rare ones that differ from them by one edit.

One inserted, deleted or replaced character changes a word's letter counts by a squared
distance of 1 or 2. So words are compared by their letter counts first, block by block:
a product of count matrices gives all squared distances between two blocks of equal or
neighbouring lengths, and only pairs within reach have their letters compared.

To keep this from comparing every word with every other, letters are dealt to four
sets. An edit touches at most two of them, so the counts of two sets stay equal, and
it is enough to compare words that agree on some two sets. Blocks are made of such
words, and blocks that come out too large are cut and compared part by part.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.shared import settle, text_or_empty

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: How many times as frequent as a word its form must be.
LEAST_RATIO = 10
N_SETS = 4
#: Which two sets of letters the words of a block agree on.
AGREED = list(combinations(range(N_SETS), 2))
BLOCK_WORDS = 2_000
MAX_COMPARED = 1 << 22  # letters compared at a time


def words_of(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """doc_id and `word`, one row for each run of letters of a minimum length in whole texts, A-Z in lower case."""
    runs = F.regexp_extract_all(text_or_empty(), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    word, capitals = F.col("word"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.when(word.rlike("[A-Z]"), F.translate(word, capitals, capitals.lower())).otherwise(word))


def letter_sets(words: DataFrame) -> dict[str, int]:
    """A set for each letter of the column `word`, dealt out by frequency so that sets are about as common."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    # One row for each character that words are made of.
    ranked = letters.orderBy(F.desc("count"), "letter").collect()
    snake = [*range(N_SETS), *reversed(range(N_SETS))]
    return {row["letter"]: snake[i % len(snake)] for i, row in enumerate(ranked)}


def _agreeing(word: Column, sets: dict[str, int], agreed: tuple[int, int]) -> Column:
    """The letters of a word that are in two sets, in order."""
    others = "".join(letter for letter, s in sets.items() if s not in agreed)
    return F.array_join(F.array_sort(F.split(F.translate(word, others, ""), "")), "")


def _first_agreed(sets: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Set of each code point, and the first entry of AGREED that two changed sets leave alone."""
    of_letter = np.zeros(max(map(ord, sets), default=0) + 1, np.int8)
    for letter, s in sets.items():
        of_letter[ord(letter)] = s
    first = np.array([[next(i for i, agreed in enumerate(AGREED) if a not in agreed and b not in agreed)
                       for b in range(N_SETS)] for a in range(N_SETS)])
    return of_letter, first


def _edited(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows of two arrays of letters are one edit apart, and the letters that it touches on both sides."""
    n, length = short.shape
    rows = np.arange(n)
    if short.shape == long.shape:
        differs = short != long
        at = differs.argmax(1)
        return differs.sum(1) == 1, short[rows, at], long[rows, at]
    ahead, behind = short != long[:, :-1], short != long[:, 1:]
    at = np.where(ahead.any(1), ahead.argmax(1), length)
    tail = np.where(behind.any(1), length - behind[:, ::-1].argmax(1), 0)
    return at >= tail, long[rows, at], long[rows, at]


def near_pairs(words: list[str], parts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of different words that are one edit apart: their places and the letters touched on both sides.

    With `parts`, only pairs of words from different parts count.
    """
    lengths = np.array([len(word) for word in words])
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    letters, kinds = np.unique(code_points, return_inverse=True)
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * len(letters) + kinds,
                         minlength=len(words) * len(letters)).reshape(len(words), -1)
    # Single precision is exact as long as squares stay below 2 ** 24.
    counts = counts.astype(np.float32 if lengths.max(initial=0) < 2_000 else np.float64)
    norms = (counts * counts).sum(1)
    by_length = {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}
    found = []
    for length, left in by_length.items():
        for right, reach in ((left, 2), (by_length.get(length + 1, left[:0]), 1)):
            distances = norms[left][:, None] + norms[right][None, :] - 2 * (counts[left] @ counts[right].T)
            first, second = np.nonzero(distances == reach)
            if right is left:
                first, second = first[first < second], second[first < second]
            first, second = left[first], right[second]
            if parts is not None:
                apart = parts[first] != parts[second]
                first, second = first[apart], second[apart]
            step = max(1, MAX_COMPARED // length)
            for a in range(0, len(first), step):
                one, other = first[a:a + step], second[a:a + step]
                edited, lost, gained = _edited(
                    code_points[starts[one][:, None] + np.arange(length)],
                    code_points[starts[other][:, None] + np.arange(lengths[other[0]])])
                found.append((one[edited], other[edited], lost[edited], gained[edited]))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    return tuple(np.concatenate(part) for part in zip(*found))


def _comparing(sets: dict[str, int]) -> Callable[[pa.Table], pa.Table]:
    of_letter, first_agreed = _first_agreed(sets)

    def compare(block: pa.Table) -> pa.Table:
        """For each word of a block, how many near ones it has there and the most frequent of them."""
        words, n = block["word"].to_pylist(), block["n"].to_numpy()
        cut = block["part_a"][0].as_py() != block["part_b"][0].as_py()
        one, other, lost, gained = near_pairs(words, block["part"].to_numpy() if cut else None)
        # A pair that agrees on several sets meets in several blocks, and counts in the first.
        counts_here = first_agreed[of_letter[lost], of_letter[gained]] == block["agreed"][0].as_py()
        one, other = one[counts_here], other[counts_here]
        one, other = np.concatenate([one, other]), np.concatenate([other, one])
        order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        best = np.full(len(words), len(words))
        np.minimum.at(best, one, rank[other])
        near = np.bincount(one, minlength=len(words))
        rows = np.flatnonzero(near)
        forms = order[best[rows]]
        return pa.table({"word": block["word"].take(rows), "n_near": near[rows].astype(np.int64),
                         "form": block["word"].take(forms), "form_n": n[forms]})

    return compare


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Number of near words of each word that has any, and the most frequent one (ties: first by code points).

    `words` holds different words and their counts `n`, and is stored: it is read several times.
    """
    sets = letter_sets(words)
    n_blocks = words.count() // block_words + 1
    rows = words.select("word", "n", F.posexplode(F.array(*[
        F.pmod(F.xxhash64(_agreeing(F.col("word"), sets, agreed)), F.lit(n_blocks)) for agreed in AGREED])))
    rows = settle(rows.withColumnsRenamed({"pos": "agreed", "col": "block"}), "word-blocks")
    large = rows.groupBy("agreed", "block").count().filter(F.col("count") > 2 * block_words).select(
        "agreed", "block", F.ceil(F.col("count") / block_words).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(large, ["agreed", "block"], "left").select(
        "agreed", "block", "word", "n", F.pmod(F.xxhash64("word"), parts).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("met"))
    return dealt.select("*", F.least("part", "met").alias("part_a"), F.greatest("part", "met").alias("part_b")).groupBy(
        "agreed", "block", "part_a", "part_b").applyInArrow(
        _comparing(sets), "word string, n_near long, form string, form_n long").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def group_spellings(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                    least_ratio: int = LEAST_RATIO) -> DataFrame:
    """Group the words of the column `word`, one row for each occurrence.

    Returns one row for each different word of at least `least_length` characters
    and `least_count` occurrences: word, n (occurrences), n_near (words one edit
    apart), form and form_n (the most frequent of them, if it is at least
    `least_ratio` times as frequent, else null) and root, where following forms
    ends. Null words are left out; other columns don't matter.
    """
    counted = settle(words.filter(F.length("word") >= least_length).groupBy("word").agg(
        F.count("*").alias("n")).filter(F.col("n") >= least_count), "words")
    frequent = F.col("form_n") >= least_ratio * F.col("n")
    described = settle(counted.join(near_words(counted), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form")).alias("form"),
        F.when(frequent, F.col("form_n")).alias("form_n")), "near-words")
    # Counts grow by the ratio with each step, so few steps lead to any root; each round doubles those taken.
    most, reach = counted.agg(F.max("n")).first()[0] or 1, least_ratio
    roots = described.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while reach * least_count <= most:
        roots = settle(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        reach *= reach
    return described.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
