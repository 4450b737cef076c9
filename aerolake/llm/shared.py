"""Helpers the corpus operators share: landed tables, settled intermediates, packed text.

Python operators work on whole Arrow batches: the text column of a batch is one
byte buffer plus offsets, so numpy handles many documents per call. `packed`
cuts a batch into slices of bounded size; only a single longer document exceeds
the bound, and it comes alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SEPARATOR_PATTERN = r"[\x20\x09-\x0D]+"

_U = np.uint64
_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[[ord(c) for c in SEPARATORS]] = True


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` in a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and all executors see, for intermediates and outputs."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def settle(frame: DataFrame, purpose: str) -> DataFrame:
    """Write `frame` to the shared folder and read it back.

    This cuts the lineage: what reads the result again neither recomputes it nor
    depends on executors that may be lost.
    """
    path = new_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def unused_name(frame: DataFrame, name: str) -> str:
    """`name`, with underscores in front until no column of `frame` has it (letter case aside)."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_or_empty(column: str | Column = "text") -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


class Packed(NamedTuple):
    """Some rows of a batch: `data[bounds[i]:bounds[i + 1]]` is the text of row `first + i`."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def packed(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[Packed]:
    """Slices of a text column with at most `max_bytes` of UTF-8 each (a longer text comes alone); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        yield Packed(first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring pieces to the hash of both."""
    x = left * _U(0x9E3779B97F4A7C15) + right
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` neighbouring units, built by doubling shorter runs."""
    if len(units) < length:
        return units[:0]
    size = 1
    while size < length:
        step = min(size, length - size)
        units = join_hashes(units[:-step], units[step:])
        size += step
    return units


class Words(NamedTuple):
    """Words of packed rows: byte positions, and `bounds[i]:bounds[i + 1]` are the words of row i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(text: Packed) -> Words:
    data, bounds = text.data, text.bounds
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(bounds), np.int64))
    inside = ~_IS_SEPARATOR[data]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, np.searchsorted(starts, bounds))


_WEIGHTS = mix(np.arange(1, 1025, dtype=np.uint64)) | _U(1)
_BYTES = mix(np.arange(1000, 1256, dtype=np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes; only a word's own bytes matter, not where it stands."""
    global _WEIGHTS
    if not len(starts):
        return np.zeros(0, np.uint64)
    longest = int((ends - starts).max())
    if longest > len(_WEIGHTS):
        _WEIGHTS = mix(np.arange(1, 2 * longest + 1, dtype=np.uint64)) | _U(1)
    sums = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), 200_000):
        b = min(a + 200_000, len(starts))
        low, high = starts[a], ends[b - 1]
        # Bytes between words count with the word before them; a separator's own value is made 0.
        place = np.arange(high - low, dtype=np.int64)
        place -= np.repeat(starts[a:b] - low, np.diff(np.append(starts[a:b], high)))
        piece = data[low:high]
        inside = ~_IS_SEPARATOR[piece]
        terms = _BYTES[piece]
        terms *= _WEIGHTS[np.minimum(place, len(_WEIGHTS) - 1)]
        terms *= inside
        sums[a:b] = np.add.reduceat(terms, starts[a:b] - low)
    return mix(sums + (ends - starts).astype(np.uint64))
