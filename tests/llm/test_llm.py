"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, secrets and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm import (
    components,
    language,
    mixing,
    nearest,
    packing,
    quality,
    repeats,
    secret_scan,
    simhash,
    vector_dedup,
    warc,
)

WORDS = {
    "en": "the house and river with many people walking under green trees while morning light falls over old stone walls".split(),
    "de": "das haus und der fluss mit vielen menschen gehen unter grünen bäumen während morgenlicht über alte mauern fällt".split(),
}
DOCS = "doc_id long, text string, lang string, source string, spans string, fingerprint int"


def prose(lang: str, words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Small documents with nulls, empty, repeated, copied and very long texts, and columns with clashing names."""
    rows = [(i, prose(lang, 20 + i, i), lang, f"s{i % 3}") for i in range(60) for lang in [("en", "de")[i % 2]]]
    rows += [(60, None, None, None), (61, "", "en", "s0"), (62, " \n", None, "s1"), (63, "123 !!", "de", "s1"), (None, "no id here", "en", None)]
    rows += [rows[3], (64, rows[4][1], "en", "s2"), (65, prose("en", 30_000, 9), "en", "s0"), (66, "Ok", "en", "s2")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_components_match_union_find(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(50)] + [(draw.randrange(100, 200), draw.randrange(100, 200)) for _ in range(60)]
    parent = {x: x for link in links for x in link}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    found = {tuple(r) for r in components.components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {(x, root(x)) for x in parent if any(x in p and p[0] != p[1] for p in links)}


def test_every_near_fingerprint_is_linked(spark):
    draw = random.Random(4)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for flips in (1, 2, 3, 4):
            q = p
            for bit in draw.sample(range(64), flips):
                q ^= 1 << bit
            prints.add(q)
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    found = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert {tuple(r) for r in found.collect()} == want


def test_near_duplicates_of_odd_rows(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == docs.count()
    assert group[64] == group[4] == 4 and group[3] == 3
    assert group[60] == group[61] == group[62] == 60
    assert simhash.near_duplicates(empty).count() == 0


def test_languages_of_held_out_rows(docs, empty):
    known = language.learn_dictionaries(docs.where("doc_id % 4 <> 2"))
    rows = docs.select("doc_id", "text", "lang", language.language("text", known).alias("f")).collect()
    held = [r for r in rows if r["doc_id"] is not None and r["doc_id"] < 60 and r["doc_id"] % 4 == 2]
    assert held and all(r["f"]["lang"] == r["lang"] and r["f"]["accepted"] for r in held)
    assert {r["doc_id"] for r in rows if r["f"]["lang"] == "und"} == {60, 61, 62, 63}
    assert language.learn_dictionaries(empty) == {}
    assert docs.select(language.language("text", {}).alias("f")).where("f.lang <> 'und' OR f.accepted").count() == 0


def test_quality_ranks_held_out_rows(spark, docs, empty):
    poor = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    rows = docs.where("doc_id < 60").withColumn("text", poor)
    labels = rows.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    odd = spark.createDataFrame([(None, 1), (5, None), (999, 0)], "doc_id long, quality int")
    ranking = quality.learn_ranking(rows, labels.where("doc_id < 40").unionByName(odd))
    for r in rows.where("doc_id >= 40").select("doc_id", quality.quality("text", ranking).alias("score")).collect():
        assert (r["score"] >= 0.5) == (r["doc_id"] % 3 != 0)
    scores = docs.select(quality.quality("text", ranking).alias("score"))
    assert scores.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality.learn_ranking(empty, labels).score(np.zeros((1, quality.FEATURES)))[0] == 0.5


def test_mix_meets_targets(docs, empty):
    rows = mixing.words_taken(docs, block_words=8).collect()
    assert len(rows) == docs.count()
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {(r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in targets) == pytest.approx(total)
    for size, target in targets:
        taken = sum(r["taken"] for r in rows if (r["source_size"], r["target"]) == (size, target))
        assert abs(taken - target) <= 24
    assert sorted(map(str, rows)) == sorted(map(str, mixing.words_taken(docs.repartition(5), block_words=8).collect()))
    assert mixing.words_taken(empty).count() == mixing.mix(empty).count() == 0


@pytest.mark.parametrize("block_words", [3, 50, 4096, 100_000])
def test_mix_meets_targets_to_the_word_at_any_block_length(docs, block_words):
    rows = mixing.words_taken(docs, block_words=block_words).collect()
    taken = {}
    for r in rows:
        taken[r["source_size"], r["target"]] = taken.get((r["source_size"], r["target"]), 0) + r["taken"]
    assert all(words == round(target) for (_, target), words in taken.items())
    assert all(r["taken"] <= 3 * r["size"] for r in rows)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_index_permutation_is_complete(size):
    assert sorted(mixing.permuted(np.arange(size), size, [1, 2])) == list(range(size))


def test_targets_are_capped_and_shared_again():
    assert mixing.capped_targets(np.array([10, 90, 0]), np.array([1.0, 1.0, 5.0])).tolist() == [30.0, 70.0, 0.0]


def test_secret_places_and_ledger(spark, empty):
    key, token = "AKIA" + "Q7" * 8, "0123456789abcdef01"
    texts = [
        f"é Password: '{token}' and {key}.",
        f"token=short secret = {token}",
        "token: password: abcdefghijkl",
        None,
        "",
        f"é Password: '{token}' and {key}.",
    ]
    versions = spark.createDataFrame(list(enumerate(texts)), "path long, text string")
    findings, ledger = secret_scan.scan_versions(versions)
    spans = {r["path"]: [tuple(s) for s in r["spans"]] for r in findings.collect()}
    assert spans[0] == spans[5] == [(2, 0, 31), (13, 2, 31), (37, 1, 57)]
    assert spans[1] == [(12, 0, 39), (21, 2, 39)]
    assert spans[2] == spans[3] == spans[4] == []
    assert ledger.count() == 4 * len(secret_scan.RULES)
    assert secret_scan.scan_blobs(versions, ledger).count() == 0
    raised = (secret_scan.RULES[0], secret_scan.Rule("hex", r"[0-9a-f]{18,}", version=2))
    assert {(r["rule"], r["version"]) for r in secret_scan.scan_blobs(versions, ledger, rules=raised).collect()} == {("hex", 2)}
    clean = versions.join(findings.drop("blob"), "path").select("path", secret_scan.redact(F.col("text"), F.col("spans")).alias("text"))
    assert {r["path"]: r["text"] for r in clean.collect()}[0] == "é [SECRET]' and [SECRET]."
    assert secret_scan.scan_versions(empty, path_col="doc_id")[0].count() == 0


def test_packing_is_an_exact_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    special = docs.limit(1).withColumn("text", F.lit("One <|endoftext|> Two, three!! it's")).withColumn("doc_id", F.lit(900).cast("long"))
    rows = docs.unionByName(special).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces = packing.pack(rows, path).collect()
    for r in rows.collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, packing.END_ID], dtype="<u4")
        own = sorted((p for p in pieces if p["doc_id"] == r["doc_id"]), key=lambda p: p["start"])
        assert [p["start"] for p in own] == [0, *np.cumsum([p["length"] for p in own])[:-1]]
        assert sum(p["length"] for p in own) == own[0]["doc_tokens"] == len(ids)
        assert all(ids[p["start"] : p["start"] + p["length"]].tobytes() == p["ids"] for p in own)
    for number in {p["sequence_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["sequence_id"] == number), key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [0, *np.cumsum([p["length"] for p in own])[:-1]]
        assert sum(p["length"] for p in own) <= packing.SEQUENCE
    assert packing.pack(empty, path).count() == 0


def test_cuts_cost_least():
    draw = np.random.default_rng(1)
    for _ in range(30):
        places = np.concatenate([[0], np.cumsum(draw.integers(1, 9, size=14))])
        costs = draw.integers(0, 5, size=15)
        cuts = packing.best_cuts(places, costs, 16)
        best = [0] + [10**9] * 14
        for j in range(1, 15):
            best[j] = min(best[i] + 16 - (places[j] - places[i]) + costs[j] for i in range(j) if places[j] - places[i] <= 16)
        where = {p: c for p, c in zip(places.tolist(), costs.tolist(), strict=True)}
        assert sum(16 - (b - a) + where[b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)) == best[-1]


def test_archives_round_trip(spark, tmp_path):
    shared, small = "<p>é</p>" * 400, "<p>small</p>"
    pages = [(1, "http://a/1", shared), (2, "http://a/2 x", small), (3, None, small), (4, "http://a/4", shared), (5, "http://a/5", None), (6, "u", "a\r\n\r\nWARC/1.1\r\n")]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{folder}")
    index = warc.index_archives(spark, f"file://{folder}")
    rows = {r["record"]: r for r in warc.read_records(index).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        record, body = rows[f"<urn:page:{page}>"], (html or "").encode()
        assert record["http_length"] == len(body)
        assert record["digest"] == "sha1:" + hashlib.sha1(body).hexdigest()
        assert record["payload"] == (None if page == 1 else body)
    assert rows["<urn:page:1>"]["kind"] == "revisit" and rows["<urn:page:1>"]["refers_to"] == "<urn:page:4>"
    some = warc.read_records(index.where("url = 'http://a/4'")).collect()
    assert [r["record"] for r in some] == ["<urn:page:4>"]


VECTORS = "vec_id long, embedding array<float>"


def odd_vectors(count: int) -> list[tuple]:
    draw = np.random.default_rng(8)
    base = draw.standard_normal((count, 16))
    base[count // 2 :] = base[: count - count // 2] + 0.02 * draw.standard_normal((count - count // 2, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    return rows + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, rows[0][1]), (905, [1.0, 2.0])]


def usable_matrix(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    rows = [(i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    return np.array([i for i, _ in rows]), np.array([np.pad(np.array(v, dtype=np.float32), (0, 16 - len(v))) for _, v in rows], dtype=float)


def test_nearest_vectors_equal_brute_force(spark):
    rows = odd_vectors(300)
    ids, vectors = usable_matrix(rows)
    scaled = np.floor(256 * vectors)
    want = set()
    for n in np.flatnonzero(ids % 50 == 0):
        scores = scaled @ scaled[n]
        order = [m for m in np.lexsort((ids, -scores)) if m != n][:5]
        want |= {(int(ids[n]), k, int(ids[m]), int(scores[m])) for k, m in enumerate(order, 1)}
    df = spark.createDataFrame(rows, VECTORS)
    assert {tuple(r) for r in nearest.nearest(df, F.col("vec_id") % 50 == 0).collect()} == want
    assert nearest.nearest(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_near_vectors_reach_brute_force(spark):
    rows = odd_vectors(300)
    ids, vectors = usable_matrix(rows)
    kept = np.abs(vectors).max(axis=1) > 0
    ids, unit = ids[kept], vectors[kept] / np.linalg.norm(vectors[kept], axis=1, keepdims=True)
    links = dict(zip(ids.tolist(), ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist(), strict=True))
    found = {r["vec_id"]: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["n_links"] <= links.get(i, 0) for i in found)
    assert sum(r["n_links"] for r in found.values()) >= 0.9 * sum(links.values())
    assert found[904]["component_id"] == 0 and found[900]["component_id"] == 900


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_repeated_strings_equal_brute_force(spark, empty, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    draw = random.Random(6)
    letters = "abcdé "
    passage, short = ("".join(draw.choices(letters, k=n)) for n in (700, 190))
    texts = ["".join(draw.choices(letters, k=300)) + passage[a:b] + "".join(draw.choices(letters, k=250)) + short for a, b in ((0, 700), (50, 400), (100, 330), (390, 700))]
    texts += [None, "", "ab" * 300, texts[0], "x" * 199]
    data = [(t or "").encode() for t in texts]
    starts: dict[bytes, int] = {}
    for text in data:
        for i in range(len(text) - 199):
            starts[text[i : i + 200]] = starts.get(text[i : i + 200], 0) + 1
    rows = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    for r in rows:
        text, covered = data[r["id"]], np.zeros(len(data[r["id"]]) + 1, dtype=bool)
        for i in range(len(text) - 199):
            if starts[text[i : i + 200]] > 1:
                covered[i : i + 200] = True
        assert r["n_removed"] == covered.sum() and r["n_bytes"] == len(text)
        assert r["n_spans"] == np.count_nonzero(np.diff(covered.astype(int), prepend=0) == 1)
        assert r["kept"] == bytes(b for b, c in zip(text, covered, strict=False) if not c)
    assert repeats.remove_repeats(empty).count() == 0


def test_a_passage_behind_many_texts_is_not_merged_in_one_task(spark, monkeypatch):
    draw = random.Random(7)
    passage = "".join(draw.choices("abcdef ", k=400))
    texts = ["".join(draw.choices("ghijkl ", k=250)) + passage for _ in range(1500)]
    merge = repeats.merge_contexts

    def bounded(batches):
        if batches := list(batches):
            assert pd.concat(batches).groupby("shared").size().max() <= 1000
            yield from merge(iter(batches))

    monkeypatch.setattr(repeats, "merge_contexts", bounded)
    rows = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        # Texts may agree on a few letters before the passage, and then strings that begin there recur too.
        kept = r["kept"].decode()
        shared = 250 - len(kept)
        assert texts[r["id"]].startswith(kept) and 0 < shared < 20 and r["n_spans"] == 1
        assert sum(t[250 - shared :] == texts[r["id"]][250 - shared :] for t in texts) > 1
        assert sum(t[249 - shared :] == texts[r["id"]][249 - shared :] for t in texts) == 1


def test_word_ids_equal_the_tokenizers():
    words = packing.WordTokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes())
    # Made-up texts from characters that lower-casing, composing and splitting treat in different ways.
    letters = "aéßÿ÷×øªºΣσςİŋ.,!?'’s-_ \t\n  ̧́n漢字0٣AÉ"
    pick = random.Random(3)
    texts = ["".join(pick.choices(letters, k=pick.randrange(40))) for _ in range(3000)] + [None, "", "x<|endoftext|>y", "it's, don't."]
    for _ in range(2):  # the second time, repeated words are remembered
        got = [ids.tolist() for ids in words.encode_all(pa.array(texts, pa.string()))]
        assert got == [words.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
