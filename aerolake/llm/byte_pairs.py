"""Byte-pair encoding of texts to token ids, and back.

A word starts as a doubly linked list of symbols, one for each of its bytes. A
priority queue holds every mergeable pair of neighbours by merge rank, leftmost
first. The best pair is merged and its new neighbours are queued; entries whose
symbols have changed since are skipped. Decoding puts vocabulary strings in a row.

The ids of words are kept for their next use, up to a fixed number of words
beyond those of one text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from aerolake.llm.shared import WORD_PATTERN, packed, table

ID_TYPE = "<u4"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
PRE_TOKENIZERS = ["Split", "ByteLevel"]
TOKENIZER_FILE = "word_bpe_49k.json"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes take the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairs:
    """Encodes and decodes with a tokenizer file of byte-level BPE that marks the ends of words and drops white space.

    Special tokens named in a text become their ids. Files that ask for other
    steps than those built here are refused with ValueError.
    """

    _loaded: dict[str, "BytePairs"] = {}

    def __init__(self, path: str, max_words: int = 1_000_000):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model, normalizer, splitter = config["model"], config["normalizer"], config["pre_tokenizer"]
        ours = (model["type"] == "BPE" and not any(model.get(k) for k in (
                    "dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges"))
                and [n["type"] for n in normalizer["normalizers"]] == NORMALIZERS
                and [p["type"] for p in splitter["pretokenizers"]] == PRE_TOKENIZERS
                and splitter["pretokenizers"][0]["invert"] and splitter["pretokenizers"][0]["behavior"] == "Removed"
                and config["decoder"] is None and config["post_processor"] is None)
        if not ours:
            raise ValueError(f"{path} asks for steps that this encoder doesn't have")
        vocabulary = model["vocab"]
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._strings = {i: s for s, i in (vocabulary | special).items()}
        self._special = {s: np.array([i], ID_TYPE).tobytes() for s, i in special.items()}
        self._special_names = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self._merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._ranks = {(a, b): rank for rank, (a, b, _) in enumerate(self._merges)}
        symbols = byte_symbols()
        self._inner = [vocabulary[s] for s in symbols]
        self._last = [vocabulary[s + (model["end_of_word_suffix"] or "")] for s in symbols]
        self._pieces = regex.compile(splitter["pretokenizers"][0]["pattern"]["Regex"])
        self._words = regex.compile(WORD_PATTERN)
        self._known: dict[str, bytes] = {}
        self._max_words = max_words

    @classmethod
    def load(cls, path: str) -> "BytePairs":
        """The encoder of this Python process for a tokenizer file."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece of a word."""
        symbols = [self._inner[b] for b in piece]
        symbols[-1] = self._last[piece[-1]]
        n, rank_of, merges = len(symbols), self._ranks.get, self._merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # An entry of the queue is rank * n + place of the left symbol.
        queue = [rank * n + i for i, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
        heapify(queue)
        while queue:
            rank, left = divmod(heappop(queue), n)
            a, b, merged = merges[rank]
            right = after[left]
            if symbols[left] != a or right == n or symbols[right] != b:
                continue  # stale: one of the two was merged since
            symbols[left], symbols[right] = merged, -1
            following = after[left] = after[right]
            if following < n:
                before[following] = left
                if (rank := rank_of((merged, symbols[following]))) is not None:
                    heappush(queue, rank * n + left)
            previous = before[left]
            if previous >= 0 and (rank := rank_of((symbols[previous], merged))) is not None:
                heappush(queue, rank * n + previous)
        return [s for s in symbols if s >= 0]

    def _encode_plain(self, word: str) -> bytes:
        """Ids of a run of characters without white space that names no special token."""
        # Lower case is taken letter by letter: a capital sigma at a word's end is no exception.
        plain = (word if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ")).lower()
        # A piece is also a word of its own, with the same ids.
        return b"".join([self._known.get(piece) or array("I", self.merge(piece.encode())).tobytes()
                         for piece in self._pieces.findall(plain)])

    def _encode_word(self, word: str) -> bytes:
        ids, at = [], 0
        for name in self._special_names.finditer(word):
            ids += self._encode_plain(word[at:name.start()]), self._special[name.group()]
            at = name.end()
        return b"".join(ids) + self._encode_plain(word[at:])

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        words = self._words.findall(text)
        try:
            return b"".join(map(self._known.__getitem__, words))
        except KeyError:
            known = self._known
            one_word = self._encode_word if self._special_names.search(text) else self._encode_plain
            for word in words:
                if word not in known:
                    known[word] = one_word(word)
            ids = b"".join(map(known.__getitem__, words))
            if len(known) > self._max_words:
                # Common words are met early, so the later half goes.
                self._known = dict(islice(known.items(), self._max_words // 2))
            return ids

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of ids with one space between them, as for tokenizer files without a decoder."""
        return " ".join(map(self._strings.__getitem__, np.frombuffer(ids, ID_TYPE).tolist()))


def _encoding(tokenizer: str, position: int, decoded: bool) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs.load(tokenizer)
        for batch in batches:
            for part in packed(batch.column(position)):
                rows = batch.slice(part.first, len(part.bounds) - 1)
                ids = [coder.encode(text or "") for text in rows.column(position).to_pylist()]
                added = [pa.array(ids, pa.binary())]
                if decoded:
                    added.append(pa.array([coder.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], [str(i) for i in range(len(rows.columns) + len(added))])

    return encode


def encode_texts(docs: DataFrame, tokenizer: str, ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of each whole text, as bytes of little-endian unsigned 32-bit integers.

    `tokenizer` is the path of a tokenizer file (see `BytePairs`), found on every
    machine. `ids` names the new column; with `decoded`, a second one of that name
    holds the text that the ids give. Columns of `docs` with these names are
    replaced. Null and empty texts have no ids.
    """
    kept = docs.drop(ids, *([decoded] if decoded else []))
    added = [StructField(ids, BinaryType())] + ([StructField(decoded, StringType())] if decoded else [])
    return kept.mapInArrow(_encoding(tokenizer, kept.columns.index("text"), bool(decoded)),
                           StructType([*kept.schema.fields, *added]))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode the documents of a data folder and decode them again.

    The tokenizer file defaults to word_bpe_49k.json in $TOKENIZER_DIR. Returns
    doc_id, n_tokens, ids_sha256 (of the ids' bytes) and decoded_sha256 (of the
    decoded text in UTF-8).
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_texts(docs, path, decoded="decoded").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
