"""Remove passages that occur more than once in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aerolake.llm.repeats import keyed, repeated_windows, with_runs, word_units
from aerolake.llm.shared import table

WINDOW_WORDS = 35


def doubled_lengths(window: int, start: int) -> list[int]:
    """Lengths from about `start` to `window`, each at most twice the one before."""
    lengths = [window]
    while lengths[0] > start:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, runs in zip(batch.column(2), batch.column(3)):
                words = text.as_buffer().to_pybytes().split()  # bytes split at exactly the six separators
                counts.append(len(words))
                at, left = 0, []
                for run in runs.as_py() or ():
                    left += words[at:max(at, run["first"])]
                    at = run["last"] + window
                left += words[at:]
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a run of `window` words that also starts anywhere else.

    Repeats within a document count, and all copies go. Returns one row per input
    row: doc_id, n_words, n_removed, kept (the words left, joined by spaces) and
    kept_sha256. Null and empty texts have no words; texts shorter than the window
    are kept whole.
    """
    texts = keyed(docs)
    runs = repeated_windows(texts, word_units, window, doubled_lengths(window, window // 4 + 1))
    id_type = dict(docs.dtypes)["doc_id"]
    return with_runs(texts, runs, "left").mapInArrow(
        _cut(window), f"doc_id {id_type}, n_words long, n_removed long, kept_sha256 string, kept string")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of the documents of a data folder without their repeated passages."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).drop("kept")
