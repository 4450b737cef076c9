"""Byte-pair encoding against the library that reads the same tokenizer files."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolake.llm.byte_pairs import BytePairs, encode_texts

tokenizers = pytest.importorskip("tokenizers")

# Made-up text: letters of several scripts, combining marks, control strings of the tokenizer and odd white space.
PIECES = ["the", "Straße", "İstanbul", "ΟΔΟΣ", "é", "we'll", "O'S", "12", "٣", "!?.", "🙂", "한국", "\x1c", "\x85", "　",
          "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", " ", "\n", "aaaaaaaaaa", "\u0000"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def whole(path):
    return tokenizers.Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES) | st.text(st.characters(max_codepoint=0x24F), max_size=5), max_size=12).map("".join))
def test_same_ids_and_text_as_the_library(path, whole, text):
    expected = whole.encode(text, add_special_tokens=False).ids
    coder = BytePairs.load(path)
    assert np.frombuffer(coder.encode(text), "<u4").tolist() == expected
    assert coder.decode(coder.encode(text)) == whole.decode(expected, skip_special_tokens=False)


def test_documents(docs, texts, no_docs, path, whole):
    found = encode_texts(docs, path, ids="score", decoded="_key")
    assert found.columns == ["doc_id", "text", "lang", "source", "score", "_key"]
    rows = {(r.doc_id, r.text): (np.frombuffer(r.score, "<u4").tolist(), r._key) for r in found.collect()}
    assert len(rows) == len(set(t[:2] for t in texts)) and found.count() == len(texts)
    for (_, text), (ids, decoded) in rows.items():
        assert ids == whole.encode(text or "", add_special_tokens=False).ids
        assert decoded == whole.decode(ids, skip_special_tokens=False)
    assert encode_texts(no_docs, path).count() == 0


def test_few_words_remembered(path, texts):
    forgetful, plain = BytePairs(path, max_words=3), BytePairs(path)
    assert [forgetful.encode(t[1] or "") for t in texts] == [plain.encode(t[1] or "") for t in texts]


def test_refuses_other_kinds_of_tokenizers(path, tmp_path):
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    config["model"]["byte_fallback"] = True
    other = tmp_path / "other.json"
    other.write_text(json.dumps(config), encoding="utf-8")
    with pytest.raises(ValueError):
        BytePairs(str(other))
