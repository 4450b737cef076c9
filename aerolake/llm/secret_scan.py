"""Secret scan: patterns, and structural proof of encoded keys and signed tokens.

Patterns alone report assignments, access keys and long hexadecimal runs. On top
of them, base64 and hexadecimal runs are decoded, and a run is reported as a key
or a token only if its inside has the right structure:

- `der_key`: DER, whose nested lengths add up to exactly the length it states, with
  the integers and object identifiers of a private or public key;
- `ssh_key`: length-prefixed fields of an OpenSSH key that end with a line;
- `jwt`: three base64url parts whose first is a JSON header naming an algorithm.

Base64 may be wrapped, indented, or part of a string literal with written-out line
breaks. A key ends where its own structure says, whatever the next line holds.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aerolake.llm.shared import table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "jwt")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
#: Base64 of a DER sequence begins with M, that of an OpenSSH key with its magic words.
_KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))"
                        r"(?:M[A-P]|b3BlbnNzaC1rZXktdjE|AAAA[A-Z])[A-Za-z0-9+/]{14,}")
_LINE = re.compile(r"([A-Za-z0-9+/]+)((?:\r?\n|(?:\\+r)?\\+n)[ \t]*(?=[A-Za-z0-9+/]))?")
_PADDING = re.compile("={0,2}")
_SSH_TYPE = re.compile(rb"(ssh|ecdsa|sk)-[a-z0-9@.-]+")
_SSH_MAGIC = b"openssh-key-v1\0"
_HEX_DER = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{30,}")
_SEQUENCE, _INTEGER, _OBJECT_ID, _BITS, _BYTES = 0x30, 0x02, 0x06, 0x03, 0x04
_MIN_ASSIGNED = 12


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER items that fill `data` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """Is this one DER sequence with the members of a private or public key?"""
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    members = der_items(outer[0][1])
    if not members:
        return False
    tags = [tag for tag, _ in members]
    if tags[0] == _INTEGER and (len(tags) >= 9 and set(tags[:9]) == {_INTEGER} or tags[1:2] == [_BYTES]):
        return True  # an RSA or elliptic-curve private key
    if tags[:3] == [_INTEGER, _SEQUENCE, _BYTES] or tags == [_SEQUENCE, _BITS]:
        algorithm = der_items(members[tags.index(_SEQUENCE)][1])
        return bool(algorithm) and algorithm[0][0] == _OBJECT_ID
    return tags == [_INTEGER, _INTEGER] and len(members[0][1]) >= 64


class Base64Lines:
    """Bytes of the base64 lines from a place in a text on: decoded once, and only as far as asked for."""

    def __init__(self, text: str, start: int):
        self._text = text
        self._next: int | None = start
        self._starts: list[int] = []
        self._counts = [0]  # digits before each line, and in all lines
        self._bytes = bytearray()
        self._rest = ""  # digits that don't fill three bytes yet

    def holds(self, size: int) -> bool:
        """Are there at least `size` bytes?"""
        while self._next is not None and len(self._bytes) < size:
            line = _LINE.match(self._text, self._next)
            self._starts.append(line.start())
            self._counts.append(self._counts[-1] + len(line[1]))
            self._next = line.end() if line[2] else None
            digits = self._rest + line[1]
            whole = len(digits) - len(digits) % 4 if self._next is not None else len(digits) - (len(digits) % 4 == 1)
            self._bytes += base64.b64decode(digits[:whole] + "=" * (-whole % 4))
            self._rest = digits[whole:]
        return len(self._bytes) >= size

    def read(self, start: int, end: int) -> bytes:
        """The bytes from `start` to `end`, or as many as there are."""
        self.holds(end)
        return bytes(self._bytes[start:end])

    def end(self, size: int) -> tuple[int, bool]:
        """Where the first `size` bytes (read before) end in the text, padding included, and whether a line ends there."""
        digits = -(-size * 4 // 3)
        line = bisect_left(self._counts, digits) - 1
        at = self._starts[line] + digits - self._counts[line]
        return _PADDING.match(self._text, at).end(), digits == self._counts[line + 1]


def der_key_size(data: Base64Lines, most: int) -> int:
    """Bytes of the DER key that `data` begins with, 0 if there is none of at most that many."""
    head = data.read(0, 6)
    width = head[1] & 0x7F if head[1] >= 0x80 else 0
    size = 2 + width + (int.from_bytes(head[2:2 + width], "big") if width else head[1])
    return size if width <= 4 and size <= most and is_der_key(data.read(0, size)) else 0


def _field_end(data: Base64Lines, at: int) -> int:
    """End of the length-prefixed field at `at`, 0 if the data ends before."""
    size = data.read(at, at + 4)
    end = at + 4 + int.from_bytes(size, "big")
    return end if len(size) == 4 and data.holds(end) else 0


def ssh_key_size(data: Base64Lines, most: int) -> int:
    """Bytes of the OpenSSH private or public key that `data` begins with, 0 if there is none."""
    if data.read(0, len(_SSH_MAGIC)) != _SSH_MAGIC:
        at = _field_end(data, 0)
        if not at or not _SSH_TYPE.fullmatch(data.read(4, at)):
            return 0
        while at := _field_end(data, at):
            if data.end(at)[1]:
                return at
        return 0
    at = len(_SSH_MAGIC)
    for _ in range(3):  # cipher, key derivation and its options
        at = _field_end(data, at)
        if not at:
            return 0
    at += 4  # the number of keys, always one
    public = _field_end(data, at)
    private = public and _field_end(data, public)
    # A key that was cut off is a secret as well.
    size = private or len(data.read(0, most))
    return size if size > at else 0


def is_signed_token(text: str) -> bool:
    header = text.split(".", 1)[0]
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, binascii.Error, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def _find_keys(text: str) -> Iterator[tuple[int, int, int]]:
    done = 0
    for m in _KEY_START.finditer(text):
        if m.start() < done:
            continue
        data, most = Base64Lines(text, m.start()), len(text) - m.start()
        kind, size = (3, der_key_size(data, most)) if m[0][0] == "M" else (4, ssh_key_size(data, most))
        if size:
            done = data.end(size)[0]
            yield m.start(), kind, done


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, rank of the kind in KINDS, end) in code points, sorted."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    spans += _find_keys(text)
    for m in _HEX_DER.finditer(text):
        if len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0])):
            spans.append((m.start(), 3, m.end()))
    if "eyJ" in text:
        spans += [(m.start(), 5, m.end()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(spans)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(text) if text else [] for text in batch.column("text").to_pylist()]
        base = [[s for s in spans if s[1] < 3] for spans in found]
        counts = [[sum(s[1] == kind for s in spans) for spans in base] for kind in range(3)]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            **{f"n_{KINDS[kind]}": pa.array(counts[kind], pa.int64()) for kind in range(3)},
            "base_sha256": pa.array([hashlib.sha256(_listed(s).encode()).hexdigest() for s in base], pa.string()),
            "spans": pa.array([_listed(s) for s in found], pa.string())})


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text, one row per input row.

    Returns doc_id; n_assign, n_access and n_hex, the pattern matches; their
    SHA-256 as a list; and `spans`, all findings as kind:start:end (code points,
    end exclusive), by start, joined by commas. A null or empty text has none.
    Columns other than doc_id and text are ignored.
    """
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the documents of a data folder."""
    return scan_secrets(table(spark, data_dir, "documents"))
