"""Remove repeated byte strings, found by sorting suffixes over a difference cover.

1. Strings that can't repeat are ruled out by shorter pieces (see `repeats`). The
   strings that are left are dealt out by one short piece of each, chosen by
   content alone, so equal strings meet. Neighbouring strings mostly share their
   piece and travel as one stretch of text; equal stretches travel once.
2. Where they meet, the suffixes at places that leave 1 or 2 when divided by 3 are
   sampled. Any two places reach sampled ones in the same 0, 1 or 2 steps: the
   sample is a difference cover.
3. The sampled suffixes are sorted by their first three bytes and named by rank.
   Three names make the key for the next, three times longer prefix, up to the
   length wanted.
4. Every start, sampled or not, now is a few bytes and the name of a sampled
   suffix. Sorted that way, equal strings are neighbours.

A piece that very many different stretches share would make too large a sort.
Its strings are grouped one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.repeats import RUNS, byte_units, keyed, merged, pieces, repeated_windows, wanted_places, with_runs
from aerolake.llm.shared import packed, settle, table

LENGTH_BYTES = 200
#: Text that is sorted at a time. Three ranks of its sampled suffixes must fit in 63 bits.
SORT_BYTES = 3_000_000
#: A piece whose stretches hold more text than this is too common to be sorted in one go.
COMMON_BYTES = 1_000_000


def _stretches(length: int, piece: int):
    """Text of the neighbouring strings that share a piece, with the place of the first one."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in packed(batch.column(2)):
                wanted = wanted_places(batch.column(3).slice(part.first, len(part.bounds) - 1), part.bounds, len(part.data))
                for hashes, rows, first, last in pieces(part.data, part.bounds, wanted, length, piece):
                    begins = part.bounds[rows] + first
                    ends = part.bounds[rows] + last + length
                    content = [part.data[a:b].tobytes() for a, b in zip(begins, ends)]
                    rows = pa.array(rows + part.first)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first), pa.array(hashes),
                         pa.array(content, pa.binary())], ["doc_id", "text_hash", "first", "piece", "content"])

    return cut


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].reshape(keys.shape)


def sampled_names(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the first `length` bytes, a multiple of 3, of the suffixes at 3i + 1 (first row) and 3i + 2.

    The text counts as followed by zeros.
    """
    n = len(data) // 3 + 1
    padded = np.zeros(3 * n + 5, np.int64)
    padded[:len(data)] = data
    triples = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
    names = _ranks(np.stack([triples[1:3 * n + 1:3], triples[2:3 * n + 2:3]]))
    have = 3
    while have < length:
        ahead = [min(have, length - have) // 3, min(2 * have, length - have) // 3]
        after = np.pad(names, ((0, 0), (0, ahead[1])))
        names = _ranks((names << 42) | (after[:, ahead[0]:ahead[0] + n] << 21) | after[:, ahead[1]:ahead[1] + n])
        have = min(3 * have, length)
    return names


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of `length` bytes at `starts` are equal to another one of them."""
    core = (length - 2) // 3 * 3
    names = sampled_names(data, core)
    repeated = np.zeros(len(starts), bool)
    for before in range(3):
        at = np.flatnonzero((starts + before) % 3)
        place = starts[at] + before
        key = names[place % 3 - 1, place // 3]
        for step in (*range(before), *range(before + core, length)):
            key = (key << 8) | data[starts[at] + step]
        order = np.argsort(key)
        equal = key[order[1:]] == key[order[:-1]]
        repeated[at[order[1:][equal]]] = True
        repeated[at[order[:-1][equal]]] = True
    return repeated


def _found(keys: list[bytes], contents: list[bytes], copies: list[int], length: int) -> pa.RecordBatch:
    """Runs of repeated starts in each stretch; those of a stretch with copies all are."""
    sizes = np.array([len(c) for c in contents])
    counts = sizes - length + 1
    ends = np.cumsum(counts)
    row = np.repeat(np.arange(len(counts)), counts)
    own = np.arange(len(row)) - (ends - counts)[row]
    repeated = repeated_starts(np.frombuffer(b"".join(contents), np.uint8), (np.cumsum(sizes) - sizes)[row] + own, length)
    repeated |= np.array(copies)[row] > 1
    before, after = np.append(False, repeated[:-1]), np.append(repeated[1:], False)
    first = np.flatnonzero(repeated & (~before | (own == 0)))
    last = np.flatnonzero(repeated & (~after | (own == counts[row] - 1)))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.binary()).take(pa.array(row[first])), pa.array(own[first]), pa.array(own[last])],
        ["key", "from", "to"])


def _sort_stretches(length: int):
    """Sort the stretches of as many pieces at a time as `SORT_BYTES` hold; rows come ordered by piece."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, group_at, group_size, group = [], 0, 0, 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != group:
                    group, group_at, group_size = row[0], len(rows), 0
                rows.append(row)
                size += len(row[2])
                group_size += len(row[2])
                if size > SORT_BYTES and group_at:
                    yield _found(*zip(*(r[1:] for r in rows[:group_at])), length)
                    rows, size, group_at = rows[group_at:], group_size, 0
        if rows:
            yield _found(*zip(*(r[1:] for r in rows)), length)

    return sort


def _grouped_strings(stretches: DataFrame, length: int) -> DataFrame:
    """What sorting finds, for stretches of pieces that are too common: each string is a row of its own."""
    strings = stretches.select("key", "n", "content", F.explode(
        F.sequence(F.lit(0), F.length("content") - length)).alias("at")).select(
        "key", "n", F.col("at").cast("long").alias("at"),
        F.unhex(F.md5(F.substr("content", F.col("at") + 1, F.lit(length)))).alias("string"))
    again = strings.groupBy("string").agg(F.sum("n").alias("times")).filter("times > 1").select("string")
    return strings.join(again, "string").select("key", F.col("at").alias("from"), F.col("at").alias("to"))


def repeated_strings(texts: DataFrame, length: int, common_bytes: int) -> DataFrame:
    """Where strings start that start elsewhere too: doc_id, text_hash and runs (first and last start).

    `texts` comes from `keyed`.
    """
    piece = -(-length // 4)
    id_type = dict(texts.dtypes)["doc_id"]
    likely = repeated_windows(texts, byte_units, length, [piece, 2 * piece])
    places = settle(with_runs(texts, likely, "inner").mapInArrow(
        _stretches(length, piece), f"doc_id {id_type}, text_hash long, first long, piece long, content binary").withColumn(
        "key", F.unhex(F.md5("content"))), "stretches")
    common = places.groupBy("piece", "key").agg(F.first(F.length("content")).alias("size")).groupBy("piece").agg(
        F.sum("size").alias("size")).filter(F.col("size") > common_bytes).select("piece", F.lit(True).alias("common"))
    common = settle(common, "common-pieces")
    distinct = places.groupBy("piece", "key").agg(F.first("content").alias("content"), F.count("*").alias("n"))
    rare = distinct.join(common, "piece", "left_anti").repartition("piece").sortWithinPartitions("piece")
    found = rare.select("piece", "key", "content", "n").mapInArrow(
        _sort_stretches(length), "key binary, from long, to long")
    if not common.isEmpty():
        found = found.union(_grouped_strings(distinct.join(common, "piece", "left_semi"), length))
    found = settle(found, "repeated-starts")
    spans = places.select("doc_id", "text_hash", "first", "key").join(found, "key").groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct(
            (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last")))).alias("spans"))
    return settle(spans.select("doc_id", "text_hash", merged("spans").cast(RUNS).alias("runs")), "runs")


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = []
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                data = text.as_buffer().to_pybytes()
                at, spans, left = 0, 0, []
                for run in runs.as_py() or ():
                    if run["first"] > at or not spans:
                        left.append(data[at:run["first"]])
                        spans += 1
                    at = run["last"] + length
                left.append(data[at:])
                kept = b"".join(left)
                facts.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(kept),
                              "n_spans": spans, "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
            yield pa.RecordBatch.from_pylist(facts, pa.schema([
                ("doc_id", batch.column(0).type), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())]))

    return remove


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH_BYTES, common_bytes: int = COMMON_BYTES) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else.

    Texts are taken as UTF-8; matches don't cross documents, repeats within one
    count, and all copies go. Returns one row per input row: doc_id, n_bytes,
    n_removed, n_spans (removed runs), kept (the bytes left, which may begin or
    end within a character) and kept_sha256. Null texts are empty, and shorter
    texts than `length` are kept whole.
    """
    texts = keyed(docs)
    id_type = dict(docs.dtypes)["doc_id"]
    runs = repeated_strings(texts, length, common_bytes)
    return with_runs(texts, runs, "left").mapInArrow(
        _remove(length), f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of the documents of a data folder without their repeated byte strings."""
    return remove_repeated_strings(table(spark, data_dir, "documents")).drop("kept")
