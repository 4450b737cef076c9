"""Token ids in files that give single documents at random.

A shard is a file of independent zstandard frames, one for each document, that
hold its token ids as little-endian unsigned 32-bit integers. Two skippable
frames follow: an Arrow table of the documents (id, first token, number of
tokens) and a seek table in the public seekable format, with each frame's sizes
and checksum. So a reader finds and decompresses only the documents it wants,
and any zstandard tool can still unpack a whole shard.

Documents are dealt to shards by range of their order, and each task writes its
shard as it goes. A shard's name is new in every attempt, and a list of shards is
written once all are complete: attempts that were lost leave files that no list
names.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.shared import SEPARATORS, WORD_PATTERN, new_folder, table

ID_TYPE = "<u4"
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

_INDEX_MAGIC, _SEEK_MAGIC, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80
_READ_BYTES = 8 << 20
_LIST = "list.parquet"
_PROBE = "Some words, it's 12 or more;\n\tdon't join (any) of\r\n them."


class WordEncoder:
    """Token ids of texts, with the ids of each word kept for its next use.

    For tokenizers that drop white space and never join words across it: there a
    text's ids are those of its words, one after the other. Others are refused. At most `max_words`
    words are remembered from text to text (about 200 bytes each); beyond that the
    later half is forgotten, since common words are met early.

    The name of a special token in a text gives that token, as the tokenizer has
    it by default; with `escape_special` it is ordinary text.
    """

    _loaded: dict[tuple[str, bool], "WordEncoder"] = {}

    def __init__(self, path: str, escape_special: bool = False, max_words: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = escape_special
        self._known: dict[str, bytes] = {}
        self._max_words = max_words
        # What Python takes for white space, but this tokenizer doesn't.
        kept = [c for c in map(chr, range(0x3001)) if c.isspace() and self._ids(f"a{c}b") != self._ids("a") + self._ids("b")]
        if set(kept) & set(SEPARATORS) or self._ids(_PROBE) != [i for word in _PROBE.split() for i in self._ids(word)]:
            raise ValueError(f"the tokenizer in {path} does not keep words apart")
        self._kept_space = re.compile(f"[{re.escape(''.join(kept))}]" if kept else "(?!)")
        self._words = re.compile(WORD_PATTERN)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @classmethod
    def load(cls, path: str, escape_special: bool = False) -> "WordEncoder":
        """The encoder of this Python process for a tokenizer file."""
        key = path, escape_special
        if key not in cls._loaded:
            cls._loaded[key] = cls(path, escape_special)
        return cls._loaded[key]

    def encode(self, text: str) -> bytes:
        words = self._words.findall(text) if self._kept_space.search(text) else text.split()
        known = self._known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            new = [word for word in set(words) if word not in known]
            for word, encoding in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                known[word] = array("I", encoding.ids).tobytes()
            ids = b"".join(map(known.__getitem__, words))
            if len(known) > self._max_words:
                self._known = dict(islice(known.items(), self._max_words // 2))
            return ids


class ShardWriter:
    def __init__(self, stream):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._frames: list[tuple[int, int, int]] = []
        self._ids: list[int | None] = []
        self._counts: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._compressor.compress(ids)
        self._stream.write(frame)
        self._frames.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self._ids.append(doc_id)
        self._counts.append(len(ids) // 4)

    def finish(self) -> dict:
        counts = np.array(self._counts, np.int64)
        index = pa.table({"doc_id": pa.array(self._ids, pa.int64()), "start": np.cumsum(counts) - counts,
                          "n_tokens": counts})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as writer:
            writer.write_table(index)
        content = sink.getvalue().to_pybytes()
        self._stream.write(struct.pack("<II", _INDEX_MAGIC, len(content)) + content)
        self._frames.append((len(content) + 8, 0, 0))
        entries = np.array(self._frames, _ENTRY).tobytes()
        self._stream.write(struct.pack("<II", _SEEK_MAGIC, len(entries) + _FOOTER.size) + entries
                           + _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _SEEKABLE))
        return {"n_docs": len(counts), "n_tokens": int(counts.sum()),
                "least_id": min((i for i in self._ids if i is not None), default=None),
                "greatest_id": max((i for i in self._ids if i is not None), default=None)}


class ShardReader:
    """Documents of one shard; `file` is a seekable binary file."""

    def __init__(self, file):
        self._file = file
        end = file.seek(0, os.SEEK_END)
        file.seek(end - _FOOTER.size)
        n_frames, flags, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != _SEEKABLE or flags != _HAS_CHECKSUMS:
            raise ValueError("not a shard: its seek table is missing")
        file.seek(end - _FOOTER.size - n_frames * _ENTRY.itemsize)
        frames = np.frombuffer(file.read(n_frames * _ENTRY.itemsize), _ENTRY)
        offsets = np.concatenate([[0], np.cumsum(frames["packed"], dtype=np.int64)])
        self._frames, self._offsets = frames[:-1], offsets[:-1]
        file.seek(int(offsets[-2]) + 8)
        self.index = pa.ipc.open_stream(file.read(int(frames[-1]["packed"]) - 8)).read_all()

    def read(self, rows: Sequence[int] | np.ndarray) -> Iterator[bytes]:
        """Token ids of the documents at these rows of the index, in ascending order; neighbours are read at once."""
        unpack = zstandard.ZstdDecompressor().decompress
        at = 0
        while at < len(rows):
            low = int(self._offsets[rows[at]])
            last = at
            while (last + 1 < len(rows) and rows[last + 1] == rows[last] + 1
                   and self._offsets[rows[last + 1] + 1] - low <= _READ_BYTES):
                last += 1
            self._file.seek(low)
            block = self._file.read(int(self._offsets[rows[last] + 1]) - low)
            for row in rows[at:last + 1]:
                frame, begin = self._frames[row], int(self._offsets[row]) - low
                ids = unpack(block[begin:begin + int(frame["packed"])], max_output_size=int(frame["size"]))
                if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != frame["checksum"]:
                    raise ValueError(f"the checksum of frame {row} does not match")
                yield ids
            at = last + 1


def _writing(folder: str, tokenizer: str, end_id: int, escape_special: bool) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encoder = WordEncoder.load(tokenizer, escape_special)
        end = np.array([end_id], ID_TYPE).tobytes()
        files, base = pafs.FileSystem.from_uri(folder)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}.zst"
        with files.open_output_stream(f"{base}/{name}", compression=None) as stream:
            writer = ShardWriter(stream)
            while first is not None:
                for doc_id, text in zip(first.column(0).to_pylist(), first.column(1)):
                    writer.add(doc_id, encoder.encode(text.as_py() or "") + end)
                first = next(batches, None)
            facts = writer.finish()
        yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, **facts}], pa.schema([
            ("shard", pa.int32()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()),
            ("least_id", pa.int64()), ("greatest_id", pa.int64())]))

    return write


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                 order_by: Sequence[str] = ("doc_id",), escape_special: bool = False) -> None:
    """Encode every whole text and write shards and their list to a new `folder`, in the order of some columns.

    `tokenizer` is the path of a tokenizer file (see `WordEncoder`), found on
    every machine. Each document ends with `end_id`. A null or empty text is
    that id alone. Null ids come first. Rows that are equal in these columns are all
    written, ordered by a hash of their text.
    """
    files, base = pafs.FileSystem.from_uri(folder)
    files.create_dir(base)
    order = [*map(F.col, order_by), F.xxhash64("text")]
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _writing(folder, tokenizer, end_id, escape_special),
        "shard int, name string, n_docs long, n_tokens long, least_id long, greatest_id long",
    ).write.parquet(f"{folder}/{_LIST}")


def _reading(folder: str, wanted: frozenset[int] | None) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pafs.FileSystem.from_uri(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with files.open_input_file(f"{base}/{shard['name']}") as file:
                reader = ShardReader(file)
                rows = np.arange(reader.index.num_rows)
                if wanted is not None:
                    rows = rows[np.isin(reader.index["doc_id"].fill_null(-1).to_numpy(), list(wanted))]
                sizes = reader.index["n_tokens"].to_numpy()[rows] * 4
                parts = np.split(rows, np.flatnonzero(np.diff(np.cumsum(sizes) // _READ_BYTES)) + 1)
                for part in (p for p in parts if len(p)):
                    index = reader.index.take(part)
                    yield pa.record_batch({
                        "doc_id": index["doc_id"].combine_chunks(),
                        "start": pa.array(index["start"].to_numpy() + shard["base"]),
                        "n_tokens": index["n_tokens"].combine_chunks(),
                        "ids": pa.array(list(reader.read(part)), pa.binary())})

    return read


def read_tokens(spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Documents from the shards of a folder: doc_id, start, n_tokens and ids (32-bit integers as bytes).

    `start` counts the tokens of all documents before it, over all shards. With
    `doc_ids`, only shards that can hold them are opened, and only their frames
    decompressed.
    """
    shards = spark.read.parquet(f"{folder}/{_LIST}")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    shards = shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))
    wanted = None
    if doc_ids is not None:
        wanted = frozenset(doc_ids)
        shards = shards.filter(F.exists(F.array(*map(F.lit, wanted)) if wanted else F.array().cast("array<long>"),
                                        lambda i: i.between(F.col("least_id"), F.col("greatest_id"))))
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(n_tasks, "shard").mapInArrow(
        _reading(folder, wanted), "doc_id long, start long, n_tokens long, ids binary")


def token_shards(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents of a data folder as token shards and describe each from what the files hold.

    The tokenizer file defaults to word_bpe_49k.json in $TOKENIZER_DIR. Returns
    doc_id, start, n_tokens (with the end id) and ids_crc32 (of the ids' bytes).
    """
    folder = new_folder(spark, "tokens")
    write_tokens(table(spark, data_dir, "documents"), folder,
                 tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
