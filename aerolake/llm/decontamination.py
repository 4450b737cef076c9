"""Find passages of a benchmark in documents, edited ones included.

Distances are edit distances in words (lower case, without punctuation).

1. A passage within the allowed distance of an item shares runs of a few whole
   words with it: one at least (pigeonhole), and the longer the item, the more,
   since each edit breaks no more runs than a run has words. Stretches of text
   with fewer of an item's runs are ruled out.
2. Item-sized windows of the stretches that are left, and the items, take the CGK
   random walk, which stutters along a word sequence by random bits and so turns a
   small edit distance into a small Hamming distance. Samples of the walk's steps
   are hashed; equal hashes make a candidate. Walks are repeated until the recall
   measured on edited copies of items with as many allowed edits reaches its target.
3. The closest passage around each candidate is found by exact edit distance.
4. Equal sequences take equal walks, so an unchanged copy is never missed. An edited
   one may be: stretches in which no unchanged copy was found are searched whole.

So every passage within the distance is found. Items of fewer than 8 words must
occur unchanged.

Items are taken in blocks of bounded size, each shipped to all tasks, so the
benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.repeats import keyed
from aerolake.llm.shared import find_words, join_hashes, mix, packed, table, text_or_empty, window_hashes, word_hashes

EDIT_SHARE = 0.15
FEW_WORDS = 8  # items with fewer must occur unchanged
RECALL = 0.95
MOST_WALKS = 32
SAMPLED = 3  # steps of a walk that one hash takes in
TRIALS = 200
BLOCK_CHARACTERS = 8_000_000
MAX_HITS = 1_000_000
MAX_CELLS = 1_000_000
_U = np.uint64
_BITS = 20


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")


def _hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For packed slices of texts: the first row, the word hashes, and each row's bounds in them."""
    for part in packed(texts):
        words = find_words(part)
        yield part.first, word_hashes(part.data, words.starts, words.ends), words.bounds


def closest_passages(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each item (a row of words) the passage of its text with the fewest edits: distance, start and end.

    Of several such passages the first is taken, and of those the shortest.
    """
    # A cell holds edits * edit + start, so the least cell has the fewest edits and then the first start.
    edit = np.int64(1 << 32)
    start = np.arange(texts.shape[1] + 1)
    best = np.tile(start, (len(texts), 1))
    for word in items.T:
        new = best + edit
        np.minimum(new[:, 1:], best[:, :-1] + (texts != word[:, None]) * edit, out=new[:, 1:])
        best = np.minimum.accumulate(new - start * edit, axis=1) + start * edit
    end = best.argmin(1)
    least = best[np.arange(len(best)), end]
    return least // edit, least % edit, end


def walk(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seeds: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Hash some steps of random walks, each over `lengths` words from its start and with a seed of its own.

    A walk moves on every other step on average, so it takes twice as many steps as it has
    words. `shares` has a row for each walk, which says where in it the hashed steps lie.
    """
    here, ends = starts.copy(), starts + lengths
    key = seeds.astype(np.uint64)
    salts = mix(key + _U(1))
    sampled = (shares * 2 * lengths[:, None]).astype(np.int64).T
    for step in range(int(sampled.max(initial=-1)) + 1):
        inside = here < ends
        seen = np.where(inside, words[np.minimum(here, len(words) - 1)], _U(0))
        for now in sampled:
            at = np.flatnonzero(now == step)
            key[at] = join_hashes(key[at], seen[at])
        # Whether the walk moves on depends on the word and the step alone.
        here += (mix(seen ^ (salts + _U(step))) & _U(1)).astype(np.int64) & inside
    return key


def edited(words: np.ndarray, edits: int, random: np.random.Generator) -> np.ndarray:
    """A copy with random edits: words replaced by new ones, put in or left out."""
    out = list(words)
    for _ in range(edits):
        at, kind = random.integers(len(out)), random.integers(3)
        out[at:at + (kind > 0)] = [random.integers(1 << 63)] if kind < 2 else []
    return np.array(out, np.uint64)


def _end_to_end(pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All pieces in one array, and where each starts."""
    return np.concatenate(pieces), np.cumsum([0, *map(len, pieces[:-1])])


@dataclass
class Walks:
    """Hashed walks of the items that allow one number of edits."""

    shares: np.ndarray  # for each repetition, where the hashed steps lie
    hashes: np.ndarray
    items: np.ndarray  # the item of each hash
    recall: float  # share of copies with all allowed edits that met their item


def hash_walks(words: list[np.ndarray], which: np.ndarray, edits: int, recall: float) -> Walks:
    """Walk along the items `which` until `recall` is reached on copies with `edits` edits, or `MOST_WALKS` times."""
    random = np.random.default_rng(11)
    trials = random.integers(0, len(which), TRIALS)
    copies = [np.append(edited(words[which[t]], edits, random), np.zeros(2 * edits, np.uint64)) for t in trials]
    lengths = np.array([len(words[i]) for i in which], np.int64)
    together, starts = _end_to_end([*(words[i] for i in which), *copies])
    lengths = np.append(lengths, lengths[trials])
    met, shares, hashes = np.zeros(TRIALS, bool), [], []
    while met.mean() < recall and len(shares) < MOST_WALKS:
        share = random.random(SAMPLED)
        found = walk(together, starts, lengths, np.full(len(starts), len(shares)), np.tile(share, (len(starts), 1)))
        shares.append(share)
        hashes.append(found[:len(which)])
        met |= found[len(which):] == hashes[-1][trials]
    return Walks(np.stack(shares), np.concatenate(hashes), np.tile(which, len(shares)), float(met.mean()))


@dataclass
class Items:
    """Searchable items of one block."""

    ids: list
    words: list[np.ndarray]
    lengths: np.ndarray
    edits: np.ndarray
    run: int
    least_shared: np.ndarray  # how many runs a passage within the allowed distance shares at least
    known: np.ndarray  # which values the low bits of the items' runs take
    runs: np.ndarray  # hashes of all runs, sorted, each once for every item that has it
    run_item: np.ndarray
    walks: dict[int, Walks]  # by the number of allowed edits
    walk_hashes: np.ndarray  # hashes of all walks, sorted, and their items
    walk_item: np.ndarray


def index_items(ids: list, words: list[np.ndarray], edit_share: float, recall: float = RECALL) -> Items:
    lengths = np.array([len(w) for w in words], np.int64)
    edits = np.where(lengths < FEW_WORDS, 0, edit_share * lengths).astype(np.int64)
    # k edits cut the kept words into at most k + 1 runs.
    run = int(np.min(-(-(lengths - edits) // (edits + 1)))) if words else 1
    pieces = [np.unique(window_hashes(w, run)) for w in words]
    runs = np.concatenate(pieces) if pieces else np.zeros(0, np.uint64)
    item = np.repeat(np.arange(len(words)), [len(p) for p in pieces])
    order = np.argsort(runs, kind="stable")
    known = np.zeros(1 << _BITS, bool)
    known[runs & _U((1 << _BITS) - 1)] = True
    least_shared = np.maximum(1, lengths - run + 1 - run * edits)
    walks = {int(k): hash_walks(words, np.flatnonzero(edits == k), int(k), recall) for k in np.unique(edits)}
    hashes = np.concatenate([np.zeros(0, np.uint64), *(w.hashes for w in walks.values())])
    by_hash = np.argsort(hashes, kind="stable")
    walked = np.concatenate([np.zeros(0, np.int64), *(w.items for w in walks.values())])
    return Items(ids, words, lengths, edits, run, least_shared, known, runs[order], item[order], walks,
                 hashes[by_hash], walked[by_hash])


def index_block(ids: list, words: list[np.ndarray], edit_share: float, recall: float = RECALL) -> list[Items]:
    """Indexes of a block's items: one for those that allow edits, and one for each length below, as their runs differ."""
    groups: dict[int, list[int]] = {}
    for i, w in enumerate(words):
        if len(w):
            groups.setdefault(min(len(w), FEW_WORDS), []).append(i)
    return [index_items([ids[i] for i in some], [words[i] for i in some], edit_share, recall) for some in groups.values()]


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers from low to high (exclusive) of each pair, and the pair that each belongs to."""
    counts = np.maximum(high - low, 0)
    owner = np.repeat(np.arange(len(low)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + low[owner], owner


def _hits(words: np.ndarray, bounds: np.ndarray, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of the items' runs in the texts: row, item and place, for some whole rows at a time."""
    runs = window_hashes(words, items.run)
    at = np.flatnonzero(items.known[runs & _U((1 << _BITS) - 1)])
    rows = np.searchsorted(bounds, at, "right") - 1
    low, high = np.searchsorted(items.runs, runs[at], "left"), np.searchsorted(items.runs, runs[at], "right")
    real = (high > low) & (at + items.run <= bounds[rows + 1])
    at, rows, low, high = at[real], rows[real], low[real], high[real]
    total = np.concatenate([[0], np.cumsum(high - low)])
    first = 0
    while first < len(at):
        last = int(np.searchsorted(total, total[first] + MAX_HITS, "right")) - 1
        if last < len(at):
            last = int(np.searchsorted(rows, rows[last], "left"))
        last = max(last, int(np.searchsorted(rows, rows[first], "right")))
        hit, owner = _spread(low[first:last], high[first:last])
        yield rows[first:last][owner], items.run_item[hit], at[first:last][owner]
        first = last


def _stretches(rows: np.ndarray, item: np.ndarray, at: np.ndarray, bounds: np.ndarray, items: Items):
    """Row, item, start and end of the stretches of text that share enough runs with an item to hold it."""
    order = np.lexsort((at, rows, item))
    rows, item, at = rows[order], item[order], at[order]
    longest = items.lengths[item] + items.edits[item]
    first = np.arange(len(at))
    last = first + items.least_shared[item] - 1
    fits = last < len(at)
    first, last = first[fits], last[fits]
    near = (item[first] == item[last]) & (rows[first] == rows[last]) & (at[last] + items.run - at[first] <= longest[first])
    first, last = first[near], last[near]
    rows, item, longest = rows[first], item[first], longest[first]
    starts = np.maximum(at[last] + items.run - longest, bounds[rows])
    ends = np.minimum(at[first] + longest, bounds[rows + 1])
    # Stretches of one item that overlap become one; starts and ends both ascend.
    new = np.ones(len(first), bool)
    new[1:] = (item[1:] != item[:-1]) | (rows[1:] != rows[:-1]) | (starts[1:] >= ends[:-1])
    begins = np.flatnonzero(new)
    closes = np.flatnonzero(np.append(new[1:], True)[:len(new)])
    return rows[begins], item[begins], starts[begins], ends[closes]


def _met(words: np.ndarray, item: np.ndarray, starts: np.ndarray, ends: np.ndarray, items: Items
         ) -> tuple[np.ndarray, np.ndarray]:
    """Item-sized windows in some stretches whose walks meet those of the stretch's item: the stretch and the window's start."""
    if not len(item):
        return item, starts
    lengths, edits = items.lengths[item], items.edits[item]
    start, owner = _spread(starts, np.maximum(ends - lengths + edits, starts) + 1)
    # Items of one length share their windows.
    longest = int(items.lengths.max()) + 1
    windows, window = np.unique(start * longest + lengths[owner], return_inverse=True)
    place, length = windows // longest, windows % longest
    allowed = np.zeros(longest, np.int64)
    allowed[items.lengths] = items.edits
    shares = np.concatenate([w.shares for w in items.walks.values()])
    first, count = np.zeros((2, int(items.edits.max()) + 1), np.int64)
    count[list(items.walks)] = [len(w.shares) for w in items.walks.values()]
    first[list(items.walks)] = np.cumsum([0, *(len(w.shares) for w in items.walks.values())])[:-1]
    pairs = [np.zeros(0, np.int64)]
    for some in np.array_split(np.arange(len(windows)), 1 + len(windows) * int(count.max()) // MAX_CELLS):
        repeat, of = _spread(np.zeros(len(some), np.int64), count[allowed[length[some]]])
        of = some[of]
        keys = walk(words, place[of], length[of], repeat, shares[first[allowed[length[of]]] + repeat])
        hit, which = _spread(np.searchsorted(items.walk_hashes, keys, "left"), np.searchsorted(items.walk_hashes, keys, "right"))
        pairs.append(np.unique(items.walk_item[hit] * len(windows) + of[which]))
    # Only stretches that share enough runs with the very item can hold it.
    found = np.isin(item[owner] * len(windows) + window, np.concatenate(pairs))
    return owner[found], start[found]


def _compare(words: np.ndarray, bounds: np.ndarray, items: Items, rows: np.ndarray, item: np.ndarray, starts: np.ndarray,
             ends: np.ndarray, best: dict[tuple[int, int], tuple[int, int, int]]) -> None:
    """Find the closest passage of each stretch by edit distance; `best` keeps the closest of each row and item."""
    widths, lengths = ends - starts, items.lengths[item]
    order = np.lexsort((-widths, lengths))
    ascending = lengths[order]
    at = 0
    while at < len(order):
        # Items of one length are compared together, the widest stretches first.
        width, same = int(widths[order[at]]), int(np.searchsorted(ascending, ascending[at], "right"))
        some = order[at:min(same, at + max(1, MAX_CELLS // width))]
        at += len(some)
        place = starts[some, None] + np.arange(width)
        # What follows a stretch is blanked out; no passage gets closer by taking it in.
        texts = np.where(place < ends[some, None], words[np.minimum(place, len(words) - 1)], _U(0))
        distances, begins, stops = closest_passages(np.stack([items.words[i] for i in item[some]]), texts)
        for i in np.flatnonzero(distances <= items.edits[item[some]]):
            row = int(rows[some[i]])
            found = (int(distances[i]), int(starts[some[i]] + begins[i] - bounds[row]), int(stops[i] - begins[i]))
            key = row, int(item[some[i]])
            best[key] = min(best.get(key, found), found)


def find_passages(words: np.ndarray, bounds: np.ndarray, items: Items, search_rest: bool = True
                  ) -> list[tuple[int, int, int, int, int]]:
    """Row, item, first word, number of words and distance of the closest passage of each item in each row.

    Without `search_rest`, only passages whose walk met that of their item are found.
    """
    if not len(words) or not items.words:
        return []
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for hits in _hits(words, bounds, items):
        rows, item, starts, ends = _stretches(*hits, bounds, items)
        which, place = _met(words, item, starts, ends, items)
        edits = items.edits[item[which]]
        _compare(words, bounds, items, rows[which], item[which], np.maximum(place - edits, starts[which]),
                 np.minimum(place + items.lengths[item[which]] + edits, ends[which]), best)
        if search_rest:
            # Unchanged copies always meet, so the first of them is known.
            rest = np.array([best.get(key, (1,))[0] > 0 for key in zip(rows.tolist(), item.tolist())], bool)
            _compare(words, bounds, items, rows[rest], item[rest], starts[rest], ends[rest], best)
    return sorted((row, item, start, n, distance) for (row, item), (distance, start, n) in best.items())


def _search(block: list[Items], id_type: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in _hashes(batch.column(2)):
                found = [(row, items.ids[item], *passage) for items in block
                         for row, item, *passage in find_passages(words, bounds, items)]
                if found:
                    rows, which, starts, counts, distances = zip(*found)
                    at = pa.array([first + r for r in rows])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(at), batch.column(1).take(at),
                         pa.array(which, id_type), pa.array(starts, pa.int64()),
                         pa.array(counts, pa.int64()), pa.array(distances, pa.int64())],
                        ["doc_id", "text_hash", "item_id", "start_word", "n_words", "distance"])

    return search


def _blocks(benchmark: DataFrame, characters: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    ids: list = []
    texts: list[str] = []
    rows = benchmark.select("item_id", normalised(text_or_empty()).alias("_text")).toLocalIterator()
    for row in rows:
        ids.append(row[0])
        texts.append(row[1])
        if sum(map(len, texts[-1000:])) > characters or len(texts) % 1000 == 0 and sum(map(len, texts)) > characters:
            yield ids, _item_words(texts)
            ids, texts = [], []
    yield ids, _item_words(texts)


def _item_words(texts: list[str]) -> list[np.ndarray]:
    return [hashes[a:b].copy() for _, hashes, bounds in _hashes(pa.array(texts, pa.string()))
            for a, b in zip(bounds[:-1], bounds[1:])]


def _find_keyed(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, recall: float = RECALL,
                block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """What `find_leaks` returns, and the text_hash that tells documents with the same id apart."""
    types = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    id_type = pa.string() if types[1] == "string" else pa.int64()
    texts = keyed(docs).select("doc_id", "text_hash", normalised(F.col("text")).alias("_text"))
    schema = f"doc_id {types[0]}, text_hash long, item_id {types[1]}, start_word long, n_words long, distance long"
    found = [texts.mapInArrow(_search(index_block(ids, words, edit_share, recall), id_type), schema)
             for ids, words in _blocks(benchmark, block_characters)]
    return reduce(DataFrame.unionAll, found)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, recall: float = RECALL,
               block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Benchmark items (item_id, text) that occur in documents with edits to at most `edit_share` of their words.

    Returns a row for each document and item found in it: doc_id, item_id,
    start_word, n_words and distance of the closest passage. Items of fewer than 8
    words must occur unchanged; those without words are in no document. Walks meet
    at least the share `recall` of copies with all allowed edits where few edits
    are allowed; a search of what they leave finds the rest. Null and empty texts
    hold nothing; repeated rows are searched each.
    """
    return _find_keyed(docs, benchmark, edit_share, recall, block_characters).drop("text_hash")


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item; others that share the id of one that does (or have none) stay."""
    leaks = _find_keyed(docs, benchmark, **options).select(
        F.col("doc_id").alias("_leak"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(leaks, (F.xxhash64(text_or_empty()) == leaks["_hash"]) & docs["doc_id"].eqNullSafe(leaks["_leak"]),
                     "left_anti")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the documents of a data folder."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
