"""Near-duplicate documents: a Jaccard join on word shingles.

1. Texts that are equal count as one, so a large group of copies costs nothing
   further.
2. MinHash signatures are cut into bands; texts that share a band are candidates.
   The numbers of bands and rows follow from the recall wanted at the threshold.
   Each shared band links its texts to one of them, never all to all.
3. The groups that these links form are compared on the full shingle sets. A
   large group is dealt into blocks, and each pair of blocks is compared once, so
   no task holds more than two blocks and every pair is still seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.components import components
from aerolake.llm.shared import Packed, find_words, mix, packed, settle, table, text_or_empty, window_hashes, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 500_000


def choose_bands(threshold: float, recall: float, unlike: float = 0.2, most_unlike: float = 0.01) -> tuple[int, int]:
    """Bands and rows per band with the fewest hashes that find a pair at `threshold` with chance `recall`.

    At the same time a pair of similarity `unlike` must become a candidate with a
    chance of at most `most_unlike`.
    """
    for rows in range(1, 33):
        bands = int(np.ceil(np.log1p(-recall) / np.log1p(-threshold ** rows)))
        if 1 - (1 - unlike ** rows) ** bands <= most_unlike:
            return bands, rows
    raise ValueError("no number of rows separates these similarities")


def shingles(text: Packed, words_each: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of packed texts, repeats included, and the bounds of each text's own.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    words = find_words(text)
    hashes = word_hashes(text.data, words.starts, words.ends)
    counts = np.diff(words.bounds)
    windows = window_hashes(hashes, words_each)
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = owner[:len(windows)] == owner[words_each - 1:] if len(windows) else np.zeros(0, bool)
    found, owner = windows[whole], owner[:len(windows)][whole]
    short = np.flatnonzero((counts > 0) & (counts < words_each))
    if len(short):
        only = [window_hashes(hashes[words.bounds[i]:words.bounds[i + 1]], int(counts[i]))[0] for i in short]
        at = np.searchsorted(owner, short)
        found, owner = np.insert(found, at, np.array(only, np.uint64)), np.insert(owner, at, short)
    return found, np.searchsorted(owner, np.arange(len(counts) + 1))


def band_hashes(found: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Hashes of the bands (columns) of each text that has shingles (rows)."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), bands), np.uint64)
    if not len(starts):
        return out
    small = (found >> np.uint64(32)).astype(np.uint32)
    seeds = mix(np.arange(2 * bands * rows, dtype=np.uint64) + np.uint64(99)).astype(np.uint32).reshape(-1, 2)
    for band in range(bands):
        key = np.full(len(starts), band, np.uint64)
        for flip, factor in seeds[band * rows:(band + 1) * rows]:
            least = np.minimum.reduceat((small ^ flip) * (factor | np.uint32(1)), starts)
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + least)
        out[:, band] = key
    return out


def _text_key() -> Column:
    return F.unhex(F.md5(text_or_empty()))


def _sign(bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in packed(batch.column(2)):
                n = len(part.bounds) - 1
                found, bounds = shingles(part)
                counts = np.diff(bounds)
                hashes = band_hashes(found, bounds, bands, rows).view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n), batch.column(1).slice(part.first, n),
                     pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(ends, hashes.reshape(-1))],
                    ["doc_id", "key", "n_shingles", "bands"])

    return sign


def _collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text (last column) by its sorted distinct shingle hashes."""
    for batch in batches:
        for part in packed(batch.column(batch.num_columns - 1)):
            found, bounds = shingles(part)
            sets = [np.unique(found[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            rows = batch.slice(part.first, len(sets))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(sets, pa.binary())],
                                             [*rows.schema.names[:-1], "shingles"])


def shared_counts(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    values = values[counts > 1]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    places = [np.searchsorted(values, s[np.isin(s, values, assume_unique=True)]) for s in sets]
    for low in range(0, len(values), columns):
        present = np.zeros((len(sets), min(columns, len(values) - low)), np.float32)
        for i, place in enumerate(places):
            a, b = np.searchsorted(place, (low, low + columns))
            present[i, place[a:b] - low] = 1
        shared += present @ present.T
    return shared


def _compare(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for group, at in rows.groupby("component").indices.items():
            part = rows.iloc[at].drop_duplicates("key")
            if len(part) < 2:
                continue
            sets = [np.frombuffer(s, np.uint64) for s in part["shingles"]]
            shared = shared_counts(sets)
            sizes = np.array([len(s) for s in sets])
            linked = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-9
            np.fill_diagonal(linked, False)
            first, second = part["first"].iloc[0], part["second"].iloc[0]
            if first != second:  # pairs within a block are compared where it meets itself
                blocks = part["block"].to_numpy()
                linked &= blocks[:, None] != blocks
            keys = part["key"].to_numpy()
            order = np.argsort(keys)
            rank = np.argsort(order)
            root = rank.copy()
            while True:
                near = np.where(linked, root, len(root)).min(1)
                new = np.minimum(root, near)
                new = np.minimum(new, new[order[new]])
                if (new == root).all():
                    break
                root = new
            some = linked.any(1)
            out.append(pd.DataFrame({
                "key": keys[some], "root": keys[order[root[some]]],
                "n_links": (linked @ part["n_copies"].to_numpy())[some], "whole": first < 0}))
        return pd.concat(out) if out else pd.DataFrame({"key": [], "root": [], "n_links": [], "whole": []}).astype(
            {"key": object, "root": object, "n_links": "int64", "whole": bool})

    return compare


def join_similar(docs: DataFrame, threshold: float = THRESHOLD, recall: float = 0.999) -> DataFrame:
    """Find all documents whose word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: doc_id; class_id, the least doc_id of the class
    of documents that links connect; copy_of, the least doc_id with the same text;
    and n_links, the number of other documents that are similar enough.

    Texts without words (null ones too) are alone, with class_id and copy_of equal
    to their own doc_id. Repeated rows are copies of each other. Rows without a
    doc_id take part; a class of nothing else has a null class_id.
    """
    return _classes(docs, threshold, recall).select("doc_id", "class_id", "copy_of", "n_links")


def _classes(docs: DataFrame, threshold: float = THRESHOLD, recall: float = 0.999) -> DataFrame:
    """What `join_similar` returns, the key of each text, and whether the row stands for its class (`leads`).

    The rows that lead have the least doc_id of their class and all the same text.
    """
    bands, rows = choose_bands(threshold, recall)
    keyed = docs.select("doc_id", _text_key().alias("key"), "text")
    id_type = dict(docs.dtypes)["doc_id"]
    signed = settle(keyed.mapInArrow(
        _sign(bands, rows), f"doc_id {id_type}, key binary, n_shingles long, bands array<long>"), "signatures")
    texts = settle(signed.filter("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("copy_of"), F.count("*").alias("n_copies"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands")), "texts")

    banded = texts.select("key", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("key").alias("head"), F.count("*").alias("n")).filter("n > 1").drop("n")
    groups = components(banded.join(heads, "band").filter("key <> head").select(
        F.col("key").alias("a"), F.col("head").alias("b")))

    members = groups.withColumnRenamed("id", "key").join(texts.drop("bands"), "key")
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks"))
    members = settle(members.join(sizes, "component").withColumn(
        "block", F.pmod(F.xxhash64("key"), "n_blocks").cast("int")), "candidates")
    wanted = members.select(F.col("key").alias("_key"), F.col("copy_of"), "component", "n_copies", "block", "n_blocks")
    # The candidates grow with the corpus, so they are merged with the texts at every size and never broadcast.
    sets = keyed.join(wanted.hint("merge"), (F.col("key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("copy_of"))).select(
        "key", "component", "n_copies", "block", "n_blocks", "text").mapInArrow(
        _collect_sets, "key binary, component binary, n_copies long, block int, n_blocks int, shingles binary")
    # A group of one block meets nothing but itself and shares a task with others; its blocks are numbered -1.
    met = F.when(F.col("n_blocks") > 1, F.transform(
        F.sequence(F.lit(0), F.col("n_blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("first"), F.greatest("block", other).alias("second")))
    ).otherwise(F.array(F.struct(F.lit(-1).alias("first"), F.lit(-1).alias("second"))))
    packs = max(1, members.count() // BLOCK_TEXTS)
    met_rows = sets.withColumn("_met", F.explode(met)).select(
        "key", "component", "n_copies", "block", "shingles", "_met.first", "_met.second",
        F.when(F.col("n_blocks") > 1, F.xxhash64("component")).otherwise(
            F.pmod(F.xxhash64("component"), F.lit(packs))).alias("_pack"))
    linked = settle(met_rows.groupBy("_pack", "first", "second").applyInPandas(
        _compare(threshold), "key binary, root binary, n_links long, whole boolean"), "links")

    across = components(linked.filter("not whole").select(F.col("key").alias("a"), F.col("root").alias("b")))
    roots = linked.filter("whole").select("key", "root").union(across.select("id", "component"))
    links = linked.groupBy("key").agg(F.sum("n_links").alias("n_links")).join(roots, "key")
    described = texts.select("key", "copy_of", "n_copies").join(links, "key", "left").select(
        "key", "copy_of", F.coalesce("root", "key").alias("root"),
        (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"))
    described = settle(described, "described")
    # Ids may be missing or shared by different texts, so the text's key decides between equal ones.
    first = F.min(F.struct(F.col("copy_of").isNull(), "copy_of", "key"))
    classes = described.groupBy("root").agg(F.min("copy_of").alias("class_id"), first["key"].alias("class_key"))
    described = described.join(classes, "root").drop("root")
    alone = F.col("n_shingles") == 0
    return signed.select("doc_id", "key", "n_shingles").join(described, "key", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("copy_of")).alias("copy_of"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "key",
        (alone | (F.col("key") == F.col("class_key")) & F.col("doc_id").eqNullSafe(F.col("copy_of"))).alias("leads"))


def keep_one_each(docs: DataFrame, **options) -> DataFrame:
    """One document of each class of near duplicates, the one with the least doc_id, with all its columns.

    A class without ids keeps one document too.
    """
    kept = _classes(docs, **options).filter("leads").select(
        F.col("doc_id").alias("_kept"), F.col("key").alias("_key")).distinct()
    return docs.join(kept, (_text_key() == kept["_key"]) & docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi") \
        .dropDuplicates(["doc_id", "text"])


def shingle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes and numbers of links of the near-duplicate documents of a data folder."""
    return join_similar(table(spark, data_dir, "documents"))
