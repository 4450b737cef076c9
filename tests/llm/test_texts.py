"""Rules, classifier, secrets, benchmark passages and chat formatting on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import string
import time
from random import Random

import numpy as np
from pyspark.sql import functions as F

from aerolake.llm.chat_format import format_conversations, formatting_digest
from aerolake.llm.decontamination import edited, find_leaks, find_passages, index_block, index_items, without_leaks
from aerolake.llm.quality_classifier import STRETCH, fit_network, fit_quality, keep_good, score_quality, stretches
from aerolake.llm.quality_rules import apply_quality_rules
from aerolake.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.conftest import sentence

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_counts(docs, texts, no_docs):
    def counts(text):
        text = text or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)} \
            if len(set(windows)) < len(windows) else set()
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))

    found = apply_quality_rules(docs).collect()
    assert sorted((tuple(r)[:7] for r in found), key=repr) == sorted(((t[0], *counts(t[1])) for t in texts), key=repr)
    assert not any(r.kept and r.base_failed for r in found)
    assert apply_quality_rules(no_docs).count() == 0


def test_quality_thresholds_follow_the_group(spark):
    rows = [(i, sentence(i, 80), "en", "plain") for i in range(60)]
    rows += [(100 + i, sentence(i, 80).replace(" ", "| "), "en", "tables") for i in range(60)]
    rows.append((999, sentence(999, 80).replace(" ", "| "), "en", "plain"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    refused = {r.doc_id for r in apply_quality_rules(docs, min_rows=30).where("NOT kept").collect()}
    assert refused == {999}


def test_classifier_learns_and_scores_whole_texts(spark, docs, texts, no_docs):
    rows = [(i, sentence(i, 60) if i % 3 else sentence(i, 60).replace(" ", "## ")) for i in range(240)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)] + [(None, None)], "doc_id long, quality int")
    network = fit_quality(corpus, labels)
    scored = {r.doc_id: r.score for r in score_quality(corpus, network).collect()}
    assert np.mean([(scored[i] >= 0.5) == (i % 3 > 0) for i in range(240)]) > 0.95
    odd = score_quality(docs, network)
    assert odd.count() == len(texts) and odd.where("score BETWEEN 0 AND 1").count() == len(texts)
    # Documents with a column named score keep its values.
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.score for r in kept.collect()} <= {"x", None}
    assert keep_good(no_docs, labels).count() == 0
    assert score_quality(no_docs, fit_network([], np.zeros(0, np.float32))).count() == 0


def test_stretches_cover_texts(spark):
    def seen(text: str) -> list[str]:
        return spark.createDataFrame([(text,)], "text string").select(stretches(F.col("text"), 4)).first()[0]

    assert seen("") == [""] and seen("short") == ["short"]
    text = sentence(3, 2_500)[:3 * STRETCH - 5]
    parts = seen(text)
    assert len(parts) == 3 and parts[0] == text[:STRETCH] and parts[-1] == text[-STRETCH:]
    assert parts[1] in text
    long = sentence(3, 30_000)
    parts = seen(long)
    assert len(parts) == 4 and all(len(p) == STRETCH for p in parts) and long.endswith(parts[-1])


def der(tag: int, content: bytes) -> bytes:
    size = bytes([len(content)]) if len(content) < 128 else b"\x82" + len(content).to_bytes(2, "big")
    return bytes([tag]) + size + content


def test_secrets(docs, texts, no_docs):
    # All of these are made up for the test; none is a real credential.
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes(range(1, 40))) for _ in range(8)))
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    kinds = ["assign", "access", "hex", "der_key", "ssh_key", "jwt"]
    found = lambda text: [(kinds[k], text[a:b]) for a, k, b in find_secrets(text)]
    assert found("é API_KEY = 'abcdefghijkl' token=short") == [("assign", "API_KEY = 'abcdefghijkl")]
    assert found("xAKIA" + "B" * 14) == [("access", "AKIA" + "B" * 14)] and not found("AKIA" + "B" * 13)
    assert found("g" + "0a" * 8 + "G") == [("hex", "0a" * 8)]
    encoded = base64.b64encode(key).decode()
    assert found(f"key {encoded} end") == [("der_key", encoded)]
    assert not found("key " + base64.b64encode(key[:-3]).decode())  # its lengths no longer fit
    assert found(f"{header}.abc.def") == [("jwt", f"{header}.abc.def")] and not found("eyJhbGciOi.abc.def")
    scanned = scan_secrets(docs).collect()
    assert len(scanned) == len(texts) and {r.base_sha256 for r in scanned} == {hashlib.sha256(b"").hexdigest()}
    assert scan_secrets(no_docs).count() == 0


def test_keys_end_where_their_structure_says():
    # All of these are made up for the test; none is a real key.
    numbers = der(0x30, der(2, b"\0" + bytes(range(1, 250)) + b"1234567") + der(2, b"\1\0\1"))
    rsa = der(0x30, der(0x30, der(6, b"*\x86H\x86\xf7\r\1\1\1") + b"\5\0") + der(3, b"\0" + numbers))
    ed25519 = der(0x30, der(2, b"\0") + der(0x30, der(6, b"+ep")) + der(4, der(4, bytes(range(32)))))
    field = lambda content: len(content).to_bytes(4, "big") + content
    ssh = field(b"ssh-ed25519") + field(bytes(range(32)))
    private = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(ssh) + field(bytes(120))
    found = lambda text: [(k, text[a:b]) for a, k, b in find_secrets(text) if k > 2]
    assert len(rsa) % 3 == len(ed25519) % 3 == 0  # no padding
    for key, kind in ((rsa, 3), (ed25519, 3), (ssh, 4), (private, 4)):
        whole = base64.b64encode(key).decode()
        lines = [whole[i:i + 64] for i in range(0, len(whole), 64)]
        for new_line in ("\n", "\r\n", "\n    ", "\\n", "\\r\\n"):
            for text in (whole, new_line.join(lines)):
                assert found(f"key:{new_line}{text}{new_line}name: x") == [(kind, text)]
                assert found(f"{text}{new_line}{text}{new_line}end") == [(kind, text)] * 2
                assert found(f"Misunderstandings{new_line}{text}") == [(kind, text)]
    short = der(0x30, der(2, b"\0") + der(0x30, der(6, b"+ep")) + der(4, der(4, bytes(range(33)))))
    text = base64.b64encode(short).decode()
    assert text.endswith("==") and found(f"{text[:-3]}\n{text[-3:]}\nname") == [(3, f"{text[:-3]}\n{text[-3:]}")]


def test_benchmark_passages(spark, docs, no_docs):
    items = [(i, sentence(1000 + i, 20 + i).capitalize() + ".") for i in range(40)] + [(90, None), (91, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = []
    for i, text in items[:40]:
        words = text.split()
        for k in range(len(words) // 10):
            words[(7 * k + i) % len(words)] = f"edit{k}"
        rows.append((i, f"{sentence(i, 70)} {' '.join(words)} {sentence(i + 50, 30)}"))
    leaky = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(leaky, benchmark).collect()}
    assert all(a == b for a, b in found) and len(found) == 40
    in_blocks = {(r.doc_id, r.item_id) for r in find_leaks(leaky, benchmark, block_characters=900).collect()}
    assert len(in_blocks) == 40
    assert find_leaks(docs, benchmark).count() == 0 and without_leaks(docs, benchmark).count() == docs.count()
    assert find_leaks(no_docs, benchmark).count() == 0 and find_leaks(docs, benchmark.limit(0)).count() == 0


def test_only_documents_with_a_passage_are_removed(spark):
    item = sentence(3000, 30)
    rows = [(i, f"{sentence(k, 40)}{' ' + item if leaky else ''}")
            for k, (i, leaky) in enumerate([(None, True), (None, False), (1, True), (1, False), (2, False)])]
    kept = without_leaks(spark.createDataFrame([*rows, (None, None)], "doc_id long, text string"),
                         spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[1], rows[3], rows[4], (None, None)], key=repr)


def test_long_passages_with_the_most_edits_allowed(spark):
    items = [(i, sentence(2000 + i, n)) for i, n in enumerate([400] * 12 + [15, 20, 38, 150, 900])]
    rows = []
    for i, text in items:
        words = text.split()
        n, k = len(words), int(0.15 * len(words))
        for at in (int((j + 0.5) * n / k) for j in reversed(range(k))):
            words[at:at + (at % 3 > 0)] = [f"edit{at}"] if at % 3 < 2 else []
        rows.append((i, f"{sentence(i, 70)} {' '.join(words)} {sentence(i + 50, 30)}"))
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame(items + [(99, sentence(99, 8))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i, _ in items]


def test_passages_are_the_closest_ones():
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    random = np.random.default_rng(5)
    for most in (1, 3, 50):
        words = [random.integers(1, 1 + most * 2, n).astype(np.uint64) for n in (8, 8, 11, 14)]
        rows = [random.integers(1, 1 + most * 2, n).astype(np.uint64) for n in (0, 5, 30, 12)]
        rows += [np.concatenate([rows[1], np.delete(w, 4), rows[1]]) for w in words]
        bounds = np.cumsum([0, *map(len, rows)])
        wanted = []
        for row, text in enumerate(rows):
            for item, own in enumerate(words):
                passages = [(edits(own, text[a:b]), a, b - a) for a in range(len(text)) for b in range(a + 1, len(text) + 1)
                            if abs(b - a - len(own)) <= 2]
                distance, start, n = min(passages, default=(99, 0, 0))
                if distance <= int(0.15 * len(own)):
                    wanted.append((row, item, start, n, distance))
        assert find_passages(np.concatenate(rows), bounds, index_items([0, 1, 2, 3], words, 0.15)) == wanted


def test_walks_meet_edited_copies():
    """Random walks alone find 0.9 of the copies with all allowed edits, for every number of edits."""
    random = np.random.default_rng(5)
    words = [random.integers(1, 1 << 63, n).astype(np.uint64) for n in np.repeat(range(8, 68), 4)]
    items, = index_block(list(range(len(words))), words, 0.15)
    assert set(items.walks) == set(range(1, 11)) and all(w.recall >= 0.9 for w in items.walks.values())
    copies = [np.concatenate([random.integers(1, 1 << 63, 20).astype(np.uint64), edited(w, int(k), random)])
              for w, k in zip(words, items.edits)]
    bounds = np.cumsum([0, *map(len, copies)])
    met = find_passages(np.concatenate(copies), bounds, items, search_rest=False)
    for edits in items.walks:
        some = np.flatnonzero(items.edits == edits)
        assert sum(row == item and item in some for row, item, *_ in met) >= 0.75 * len(some)
    assert sum(row == item for row, item, *_ in met) >= 0.9 * len(words)
    assert len(find_passages(np.concatenate(copies), bounds, items)) == len(words)


def test_short_items_must_occur_unchanged(spark):
    benchmark = spark.createDataFrame([(1, "one two three"), (2, "four"), (3, ""), (4, None), (5, "a b c d e f g")],
                                      "item_id long, text string")
    leaky = spark.createDataFrame([(1, "so one, two three!"), (2, "one two, then three"), (3, "Four a b c d e f g"),
                                   (4, "a b c d f g"), (5, None)], "doc_id long, text string")
    assert sorted(map(tuple, find_leaks(leaky, benchmark).collect())) == [(1, 1, 1, 3, 0), (3, 2, 0, 1, 0), (3, 5, 1, 7, 0)]


def plain_secrets(text: str) -> list[tuple[int, int, int]]:
    """Base spans found character by character, without regular expressions."""
    spans, names = [], ("password", "passwd", "secret", "token", "api_key", "apikey")
    value = set(string.ascii_letters + string.digits + "+/_.=-")
    at = 0
    while at < len(text):
        end = None
        for name in names:
            if "".join(c.lower() if c.isascii() else c for c in text[at:at + len(name)]) != name:
                continue
            here = at + len(name)
            here += text[here:here + 1] in ("'", '"') and here < len(text)
            while text[here:here + 1] == " ":
                here += 1
            if text[here:here + 1] not in (":", "="):
                continue
            here += 1
            while text[here:here + 1] == " ":
                here += 1
            here += text[here:here + 1] in ("'", '"') and here < len(text)
            stop = here
            while stop < len(text) and text[stop] in value:
                stop += 1
            if stop > here:
                end = stop
                if stop - here >= 12:
                    spans.append((at, 0, stop))
                break
        at = end or at + 1
    for kind, least, letters, start in ((1, 18, set(string.ascii_uppercase + string.digits), "AKIA"), (2, 16, set("0123456789abcdef"), "")):
        at = 0
        while at < len(text):
            stop = at
            if text.startswith(start, at):
                stop = at + len(start)
                while stop < len(text) and text[stop] in letters:
                    stop += 1
            if stop > at + len(start) and stop - at >= least:
                spans.append((at, kind, stop))
            at = max(at + 1, stop) if stop > at + len(start) else at + 1
    return sorted(spans)


def test_base_patterns_by_brute_force():
    # Made-up strings from the pieces that the patterns are about.
    pieces = ["password", "PASSWD", "secret", "Token", "api_key", "apikey", "api", "'", '"', " ", "  ", ":", "=", "==", "AKIA", "AKIAAKIA",
              "0123456789abcdef", "deadbeef", "ABCDEFGHIJ0123", "x-y_z.w+v/", "short", "é", "\n", "ſecret", "K"]
    random = Random(3)
    for _ in range(4000):
        text = "".join(random.choices(pieces, k=random.randint(1, 9)))
        assert [s for s in find_secrets(text) if s[1] < 3] == plain_secrets(text), text


def test_long_encoded_text_takes_linear_time():
    # A made-up megabyte that begins like a public key and goes on as empty fields.
    run = base64.b64encode(b"\0\0\0\x07ssh-rsa" + b"\0" * 800_000 + b"\xff" * 7).decode()
    begun = time.process_time()
    find_secrets(f"key {run}/")
    assert time.process_time() - begun < 5


def test_chat_formatting(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\/s> é <s>"), (1, 1, "assistant", "<\\/s> é <s>"),
             (1, None, "system", None), (2, 0, None, "[INST"), (2, 1, "assistant", ""), (2, 2, "assistant", "plain")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    text = {r.conv_id: r.formatted for r in formatted.collect()}
    assert text[2] == "<s>[INST][/INST][INST</s>[INST]assistant[/INST]</s>[INST]assistant[/INST]plain</s>"
    found = {r.conv_id: r for r in formatting_digest(formatted).collect()}
    for conv in (1, 2):
        own = sorted(((t if t is not None else -1), r or "", x or "") for c, t, r, x in turns if c == conv)
        whole = "".join(f"{r}\n{x}\n" for _, r, x in own)
        trained = "".join(x for _, r, x in own if r == "assistant")
        assert found[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (found[conv].n_turns, found[conv].loss_chars) == (len(own), len(trained))
        assert found[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
        assert found[conv].formatted_chars == len(text[conv])
