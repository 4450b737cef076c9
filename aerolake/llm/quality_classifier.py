"""Quality classifier: a byte-level convolutional network.

Learned filters slide over the bytes of the whole text. Their outputs are
max-pooled within chunks that overlap by half; the mean and the maximum over all
chunks of a document are combined into one probability. A filter of eight bytes
is applied as four table lookups of byte pairs, so scoring is a few numpy calls
for many documents at once.

The network is fitted on a bounded sample of labelled documents. Each round it sees
one stretch of every text, taken from a set that is spread over the whole text.
Scoring always covers whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from aerolake.llm.shared import Packed, packed, table, text_or_empty, unused_name

WIDTH = 8  # bytes that a filter sees; even
HALF_CHUNK = 128
STRETCH = 24 * HALF_CHUNK  # characters of a text that one round of fitting sees
ROUNDS = 24
HELD_OUT_OF = 3
HELD_OUT_REMAINDER = 1


@dataclass
class Network:
    """`filters[i, b, f]`: weight of byte b at place i in filter f; `output` combines the pooled filters."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: float


def _pool(halves: np.ndarray) -> np.ndarray:
    """Maxima of neighbouring half chunks (second-last axis); a single one stays."""
    return np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves


def _features(chunks: np.ndarray) -> np.ndarray:
    return np.concatenate([chunks.mean(0), chunks.max(0)])


class Scorer:
    def __init__(self, network: Network):
        self._network = network
        tables = network.filters[0::2, :, None, :] + network.filters[1::2, None, :, :]
        self._pairs = tables.reshape(WIDTH // 2, 65536, -1).astype(np.float32)

    def _half_chunks(self, text: np.ndarray) -> np.ndarray:
        """Pooled outputs of one stretch: `text` ends with WIDTH - 1 bytes that only complete the last outputs."""
        pairs = (text[:-1].astype(np.uint16) << 8) | text[1:]
        n = len(text) - WIDTH + 1
        out = self._pairs[0].take(pairs[:n], axis=0)
        for i in range(1, WIDTH // 2):
            out += self._pairs[i].take(pairs[2 * i:2 * i + n], axis=0)
        whole = n // HALF_CHUNK * HALF_CHUNK
        halves = out[:whole].reshape(-1, HALF_CHUNK, out.shape[1]).max(1)
        if whole < n:
            halves = np.concatenate([halves, out[whole:].max(0, keepdims=True)])
        return np.maximum(halves + self._network.bias, 0)

    def scores(self, text: Packed, stretch: int = 256 * HALF_CHUNK) -> np.ndarray:
        """A probability for each text, in stretches that stay in the processor's cache.

        Each text is laid out from a half chunk's border on, so many short texts
        share a stretch and long ones take several.
        """
        sizes = np.maximum(np.diff(text.bounds), 1)
        n_halves = -(-(sizes + WIDTH - 1) // HALF_CHUNK)
        first = np.concatenate([[0], np.cumsum(n_halves)])
        laid = np.zeros(first[-1] * HALF_CHUNK + WIDTH - 1, np.uint8)
        for i, (a, b) in enumerate(zip(text.bounds[:-1], text.bounds[1:])):
            laid[first[i] * HALF_CHUNK:first[i] * HALF_CHUNK + b - a] = text.data[a:b]
        halves = np.concatenate([self._half_chunks(laid[a:a + stretch + WIDTH - 1])
                                 for a in range(0, len(laid) - WIDTH + 1, stretch)])
        sums = np.stack([_features(_pool(halves[a:b])) for a, b in zip(first[:-1], first[1:])])
        return 1 / (1 + np.exp(-np.clip(sums @ self._network.output + self._network.output_bias, -30, 30)))


def fit_network(texts: list[list[bytes]], labels: np.ndarray, n_filters: int = 16, rounds: int = ROUNDS,
                most_steps: int = 1_200, batch: int = 32, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit by Adam on the logistic loss; each round sees one random stretch of each text.

    `texts` holds the stretches of each text, one at least. `batch` texts make a step; fitting ends after `rounds` rounds or `most_steps` steps.
    """
    random = np.random.default_rng(seed)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.99
    weights = {
        "filters": random.normal(0, 0.15, (WIDTH, 256, n_filters)).astype(np.float32),
        "bias": np.zeros(n_filters, np.float32),
        "output": random.normal(0, 0.1, 2 * n_filters).astype(np.float32),
        "output_bias": np.array([np.log(share / (1 - share))], np.float32)}
    if len(set(labels.tolist())) > 1:
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
        step, total = 0, min(most_steps, rounds * -(-len(texts) // batch))
        while step < total:
            order = random.permutation(len(texts))
            for a in range(0, len(order), batch)[:total - step]:
                chosen = order[a:a + batch]
                seen = [texts[i][random.integers(len(texts[i]))] for i in chosen]
                slopes = _slopes(weights, seen, labels[chosen])
                step += 1
                for k, g in slopes.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    size = rate * (1 - step / (total + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                    weights[k] -= size * m / (np.sqrt(v) + 1e-7)
    return Network(weights["filters"], weights["bias"], weights["output"], float(weights["output_bias"][0]))


def _slopes(weights: dict[str, np.ndarray], texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
    """Mean gradient of the loss; only the winning place of each filter in a half chunk gets any."""
    filters, output = weights["filters"], weights["output"]
    n_filters = filters.shape[2]
    slopes = {k: np.zeros_like(w) for k, w in weights.items()}
    places = np.arange(WIDTH)
    every = np.arange(n_filters)
    for text, label in zip(texts, labels):
        n_halves = -(-(max(len(text), 1) + WIDTH - 1) // HALF_CHUNK)
        laid = np.zeros(n_halves * HALF_CHUNK + WIDTH - 1, np.uint8)
        laid[:len(text)] = np.frombuffer(text, np.uint8)
        n = n_halves * HALF_CHUNK
        out = filters[0].take(laid[:n], axis=0)
        for i in range(1, WIDTH):
            out += filters[i].take(laid[i:i + n], axis=0)
        out = out.reshape(n_halves, HALF_CHUNK, n_filters)
        best = out.argmax(1)
        raw = np.take_along_axis(out, best[:, None], 1)[:, 0] + weights["bias"]
        halves = np.maximum(raw, 0)
        chunks = _pool(halves)
        features = _features(chunks)
        error = 1 / (1 + np.exp(-np.clip(features @ output + weights["output_bias"][0], -30, 30))) - label
        slopes["output"] += error * features
        slopes["output_bias"] += error
        to_chunks = np.repeat(error * output[None, :n_filters] / len(chunks), len(chunks), 0)
        to_chunks[chunks.argmax(0), every] += error * output[n_filters:]
        to_halves = np.zeros_like(halves)
        if n_halves > 1:
            left = halves[:-1] >= halves[1:]
            to_halves[:-1] += to_chunks * left
            to_halves[1:] += to_chunks * ~left
        else:
            to_halves += to_chunks
        to_halves *= raw > 0
        slopes["bias"] += to_halves.sum(0)
        half, which = np.nonzero(to_halves)
        seen = laid[(half * HALF_CHUNK + best[half, which])[:, None] + places]
        np.add.at(slopes["filters"], (places[None, :], seen, which[:, None]), to_halves[half, which][:, None])
    return {k: g / len(texts) for k, g in slopes.items()}


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of fitting."""
    return F.crc32(doc_id.cast("string")) % HELD_OUT_OF == HELD_OUT_REMAINDER


def stretches(text: Column, most: int = ROUNDS) -> Column:
    """Up to `most` stretches of a text, spread evenly over it; together they are the whole text if they can be."""
    spare = F.greatest(F.length(text) - STRETCH, F.lit(0))
    last = F.least(F.ceil(spare / STRETCH), F.lit(most - 1)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(
        text, F.floor(spare * i / F.greatest(last, F.lit(1))).cast("int") + 1, F.lit(STRETCH)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4_000) -> Network:
    """Fit on at most `sample_rows` labelled ids, drawn by a hash, and the texts that `docs` has for them.

    Held-out documents and null labels are never used. Without labels of both
    kinds the network gives every text the share of label 1 (0.99 at most). A null
    text counts as empty.
    """
    usable = labels.filter(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("_id"), F.col("quality").alias("_label"))
    present = usable.join(docs.select("doc_id"), F.col("_id") == F.col("doc_id"), "left_semi")
    chosen = present.orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    # Repeated ids give more rows than were chosen, so the bound is set once more.
    rows = texts.select("doc_id", "_label", stretches(text_or_empty()).alias("_seen")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "_label", F.xxhash64("_seen")).limit(sample_rows).collect()
    return fit_network([[s.encode() for s in row["_seen"]] for row in rows],
                       np.array([row["_label"] for row in rows], np.float32))


def score_quality(docs: DataFrame, network: Network, score_column: str = "score") -> DataFrame:
    """Add the probability that a text is good to the columns of `docs`, under the name `score_column`.

    Null and empty texts are scored as a text without bytes. An existing column of
    that name is replaced.
    """
    kept = docs.drop(score_column)
    columns = kept.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(network)
        for batch in batches:
            scores = [scorer.scores(part) for part in packed(batch.column(columns.index("text")), 1 << 20)]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores.astype(np.float64))], [*columns, score_column])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField(score_column, DoubleType())]))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose score is at least `least`, with all their own columns unchanged.

    A null or empty text stays or goes as a text without bytes would.
    """
    score = unused_name(docs, "score")
    return score_quality(docs, fit_quality(docs, labels), score).filter(F.col(score) >= least).drop(score)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of a data folder's documents: doc_id, held_out, score and predicted (1 from a score of 0.5 on)."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
