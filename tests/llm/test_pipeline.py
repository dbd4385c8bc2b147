"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, source string, n_chars long"


def made_up_text(seed: int, words: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(words))


def test_different_texts_without_an_id_or_with_a_shared_one_all_stay(spark):
    texts = [made_up_text(n) for n in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[4]), (9, texts[4]), (None, texts[4]), (None, None)]
    docs = spark.createDataFrame([(i, t, "s", len(t or "")) for i, t in rows], DOCS)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    want = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, None)]
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted(want, key=str)


def test_the_mix_takes_parts_of_very_long_documents(spark):
    texts = {1: (" \n" + made_up_text(1, 6400), "a"), 2: (made_up_text(2, 6400), "b"), 3: (made_up_text(3, 100), "b")}
    docs = spark.createDataFrame([(i, t, s, len(t)) for i, (t, s) in texts.items()], DOCS)
    parts = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    words = {s: sum(len(p["text"].split()) for p in parts if p["source"] == s) for s in "ab"}
    assert abs(words["a"] - 12900 / 3) <= 64 and abs(words["b"] - 12900 * 2 / 3) <= 128
    assert all(p["text"] in texts[p["doc_id"]][0] and p["n_chars"] == len(p["text"]) for p in parts)


def test_the_mix_keeps_documents_whole_but_at_block_edges(spark):
    texts = {i: made_up_text(i, 100) for i in range(400)}
    docs = spark.createDataFrame([(i, t, "ab"[i % 2], len(t)) for i, t in texts.items()] + [(None, None, None, None), (900, "", "a", 0)], DOCS)
    parts = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    cut = [p for p in parts if p["text"].strip() != texts[p["doc_id"]]]
    # 20,000 words a source make five blocks; a pass over them cuts at most four documents, and the target's end one more.
    assert len(cut) <= 2 * 2 * 5 * 2 and len(parts) > 390
    assert all(p["text"].strip() in texts[p["doc_id"]] for p in cut)
    assert sum(len(p["text"].split()) for p in parts) in range(39_999, 40_002)


def test_stages_take_tables_without_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.without_secrets, corpus_pipeline.mixed_sources):
        assert stage(spark, empty, "").columns == empty.columns
        assert stage(spark, empty, "").count() == 0


def test_secrets_give_way_to_a_mark(spark):
    # The credentials are made up for the test.
    rows = [(1, "password = abcdefghijkl end", "s", 27), (2, "clean", "s", 5), (3, None, "s", None), (4, "", None, 0)]
    kept = corpus_pipeline.without_secrets(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert {(r["doc_id"], r["text"], r["n_chars"]) for r in kept} == {(1, "[SECRET] end", 12), (2, "clean", 5), (3, None, None), (4, "", 0)}
