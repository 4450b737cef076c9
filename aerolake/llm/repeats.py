"""Search for repeated windows, level by level.

A window is a run of consecutive units (words or bytes) of one document. Looking
for repeated windows of the full length at every place would sort the whole
corpus. Instead the search starts with short pieces: each window is represented
by one piece of it, chosen by content alone, so equal windows choose equal
pieces, and neighbouring windows mostly share theirs. Windows whose piece occurs
once in the corpus can't repeat and drop out. Those that are left are looked at
with pieces of twice the length, and so on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.shared import Packed, find_words, mix, packed, settle, text_or_empty, window_hashes, word_hashes

RUNS = "array<struct<first: long, last: long>>"
MAX_BROADCAST_BYTES = 32 << 20
_STRETCH = 1 << 20
_PLACE = np.uint64((1 << 31) - 1)
_BYTES = mix(np.arange(500, 756, dtype=np.uint64))

Units = Callable[[Packed], tuple[np.ndarray, np.ndarray]]


def word_units(text: Packed) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(text)
    return word_hashes(text.data, words.starts, words.ends), words.bounds


def byte_units(text: Packed) -> tuple[np.ndarray, np.ndarray]:
    return text.data, text.bounds


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, a hash of the text that tells rows with the same id apart, and the text (null: empty)."""
    text = text_or_empty()
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))


def with_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Join texts with their runs; the runs are sent to all tasks if they are few, else both sides are shuffled."""
    small = runs.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    entries, rows = small.agg(F.coalesce(F.sum(F.size("runs")), F.lit(0)), F.count("*")).first()
    if 16 * entries + 64 * rows <= MAX_BROADCAST_BYTES:
        small = F.broadcast(small)
    return texts.join(small, (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")), how) \
        .select("doc_id", "text_hash", "text", "runs")


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every `size` neighbouring values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def wanted_places(runs: pa.ListArray, bounds: np.ndarray, n: int) -> np.ndarray:
    """Which of `n` places lie in the runs of their rows."""
    counts = runs.value_lengths().fill_null(0).to_numpy()
    flat = runs.flatten()
    base = np.repeat(bounds[:-1], counts)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, base + flat.field("first").to_numpy(), 1)
    np.add.at(edges, base + flat.field("last").to_numpy() + 1, -1)
    return np.cumsum(edges[:-1]) > 0


def pieces(units: np.ndarray, bounds: np.ndarray, wanted: np.ndarray | None, window: int, length: int):
    """The piece of each wanted window: hash, row, and first and last start of the windows that share it."""
    for a in range(0, len(units) - window + 1, _STRETCH):
        part = units[a:a + _STRETCH + window - 1]
        hashes = window_hashes(_BYTES[part] if part.dtype == np.uint8 else part, length)
        starts = np.arange(a, a + len(part) - window + 1)
        row = np.searchsorted(bounds, starts, "right") - 1
        fits = starts + window <= bounds[row + 1]
        if wanted is not None:
            fits &= wanted[starts]
        starts, row = starts[fits], row[fits]
        if not len(starts):
            continue
        if length < window:
            # The least hash wins, and of equal ones the leftmost: the place fills the low bits.
            marked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
            chosen = (_least(marked, window - length + 1)[starts - a] & _PLACE).astype(np.int64)
        else:
            chosen = starts - a
        new = np.ones(len(starts), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts)) - 1
        at = row[first]
        yield hashes[chosen[first]].view(np.int64), at, starts[first] - bounds[at], starts[last] - bounds[at]


def _find_pieces(units_of: Units, window: int, length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in packed(batch.column(2)):
                units, bounds = units_of(part)
                wanted = None
                if batch.num_columns > 3:
                    wanted = wanted_places(batch.column(3).slice(part.first, len(bounds) - 1), bounds, len(units))
                for hashes, rows, first, last in pieces(units, bounds, wanted, window, length):
                    rows = pa.array(rows + part.first)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes), batch.column(0).take(rows), batch.column(1).take(rows),
                         pa.array(first), pa.array(last)], ["piece", "doc_id", "text_hash", "first", "last"])

    return find


def merged(spans: str) -> Column:
    """Join touching spans of a sorted array of (first, last)."""
    begins = F.filter(spans, lambda x, i: (i == 0) | (x["first"] > F.get(spans, i - 1)["last"] + 1))
    ends = F.filter(spans, lambda x, i: (i == F.size(spans) - 1) | (F.get(spans, i + 1)["first"] > x["last"] + 1))
    return F.zip_with(begins, ends, lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")))


def repeated_windows(texts: DataFrame, units_of: Units, window: int, lengths: Sequence[int]) -> DataFrame:
    """Starts of windows whose pieces repeat at each of the growing `lengths`.

    `texts` comes from `keyed`. Returns doc_id, text_hash and runs (first and last
    start of neighbouring windows) of documents that have any. If the last length
    is the window itself, these are exactly the windows that occur elsewhere too.
    """
    id_type = dict(texts.dtypes)["doc_id"]
    source, runs = texts, None
    for length in lengths:
        found = settle(source.mapInArrow(
            _find_pieces(units_of, window, length),
            f"piece long, doc_id {id_type}, text_hash long, first long, last long"), "pieces")
        repeated = found.groupBy("piece").count().filter("count > 1").select("piece")
        spans = found.join(repeated, "piece").groupBy("doc_id", "text_hash").agg(
            F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
        runs = settle(spans.select("doc_id", "text_hash", merged("spans").alias("runs")), "runs")
        if runs.isEmpty():
            break
        source = with_runs(texts, runs, "inner")
    return runs
