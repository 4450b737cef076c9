"""Source mixing, token shards and the pipeline that joins all steps."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerolake.llm.source_mixing import curriculum, mix_in_order, plan_mix, source_mixing
from aerolake.llm.token_shards import TOKENIZER_FILE, WordEncoder, read_tokens, write_tokens
from tests.llm.conftest import sentence


def test_mix_reaches_targets(spark):
    rows = [(i, sentence(i, 30), "abc"[min(i % 10, 2)]) for i in range(600)]
    planned = plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {r.source: r for r in planned.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum("taken").alias("taken"),
        F.max("copies").alias("copies")).collect()}
    assert found["a"].target == pytest.approx(3 * found["a"].size) and found["a"].copies == 3
    assert found["b"].target == pytest.approx(3 * found["b"].size)
    assert sum(r.target for r in found.values()) == pytest.approx(600 * 30)
    assert all(abs(r.taken - r.target) <= 30 for r in found.values())


def test_mix_of_odd_rows(docs, texts, no_docs):
    planned = plan_mix(docs).collect()
    assert len(planned) == len(texts) and all(r.taken == r.size * r.copies <= 3 * r.size for r in planned)
    assert sorted(map(repr, planned)) == sorted(map(repr, plan_mix(docs).collect()))
    assert curriculum(docs).columns == docs.columns
    assert plan_mix(no_docs).count() == 0 and curriculum(no_docs).count() == 0


def test_mix_is_read_off_the_training_order(spark, docs, no_docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mixed = source_mixing(spark, str(tmp_path))
    found = mixed.collect()
    assert sorted(map(repr, mixed.drop("places").collect())) == sorted(map(repr, plan_mix(docs).collect()))
    assert all(len(r.places) == r.copies for r in found)
    ordered = sorted((place, position) for r in found for place, position in zip(r.places, r.positions))
    assert [place for place, _ in ordered] == list(range(sum(r.copies for r in found)))
    assert [position for _, position in ordered] == sorted(position for _, position in ordered)
    assert mix_in_order(no_docs).count() == 0


def test_training_order_without_ids_and_with_clashing_names(spark):
    # Two sources without any ids, told apart by an extra column that has the name of a helper's column.
    rows = [(None, sentence(i, 30), "ab"[i % 2], i) for i in range(60)]
    rows += [(None, "", "a", 98), (None, None, "b", 99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position long")
    planned = {r.source: r.taken for r in plan_mix(docs).groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    ordered = curriculum(docs)
    assert ordered.columns == docs.columns
    taken = {r.source: 30 * r["count"] for r in ordered.groupBy("source").count().collect()}
    assert taken == planned
    assert set(map(tuple, ordered.collect())) <= set(rows)


def test_tokens_round_trip(spark, docs, texts, no_docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    folder = tempfile.mkdtemp(prefix="aerolake-tokens-", dir="/tmp")
    write_tokens(docs, f"{folder}/all", path)
    found = read_tokens(spark, f"{folder}/all").orderBy("start").collect()
    ordered = sorted(texts, key=lambda t: (t[0] is not None, t[0] or 0))
    start = 0
    assert len(found) == len(texts)
    for row, (doc_id, text, *_) in zip(found, ordered):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    assert {r.doc_id for r in read_tokens(spark, f"{folder}/all", [4, 10, 77]).collect()} == {4, 10}
    write_tokens(no_docs, f"{folder}/none", path)
    assert read_tokens(spark, f"{folder}/none").count() == 0


def test_names_of_special_tokens():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up text that holds the tokenizer's own control strings.
    text = "one<|endoftext|>two <|startoftext|> <|ENDOFTEXT|>"
    ids = np.frombuffer(WordEncoder.load(path).encode(text), "<u4").tolist()
    assert ids == tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids and 49407 in ids
    assert not {49406, 49407} & set(np.frombuffer(WordEncoder.load(path, escape_special=True).encode(text), "<u4").tolist())


def test_pipeline(spark, sf0001):
    pytest.importorskip("tokenizers")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    tokens = corpus_pipeline.run(spark, sf0001)
    assert 0.5 * docs.count() < tokens.select("doc_id").distinct().count() < docs.count()
    assert tokens.join(docs, "doc_id", "left_anti").count() == 0


def test_words_are_kept_apart_as_the_tokenizer_does():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, TOKENIZER_FILE)
    encoder, whole = WordEncoder(path), Tokenizer.from_file(path)
    for space in (c for c in map(chr, range(0x3001)) if c.isspace()):
        text = f"one{space}two {space}three's"
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(space)
    with pytest.raises(ValueError):
        WordEncoder(os.path.join(folder, "byte_bpe_50k.json"))
