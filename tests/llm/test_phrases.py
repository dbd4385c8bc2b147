"""Benchmark passages against a scan of every window; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow.parquet as pq
import pytest

from revlens.llm import phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = words_of(text)
        width = min(10, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            windows.setdefault(tuple(words[start : start + width]), set()).add(item)
    widths = {len(w) for w in windows}
    found = []
    for doc, text in docs:
        words, hit, of = words_of(text), set(), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                items_here = windows.get(tuple(words[start : start + width]))
                if items_here:
                    hit |= set(range(start, start + width))
                    of |= items_here
        found.append((doc, len(words), len(hit), sorted(str(i) for i in of if i is not None)))
    return sorted(found, key=str)


def test_passages_equal_a_scan_of_every_window(spark):
    draw = random.Random(5)
    vocabulary = ["the", "of", "É", "é", "Zug", "zug", "a1", "7", "ß", "rare", "word", "x"]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice((1, 2, 9, 10, 11, 25))))) for i in range(30)]
    items += [(3, "the the the the the the the the the the the"), (None, items[0][1]), (40, None), (41, " .,"), (42, "unseen"), items[5]]
    docs = [(n, " ".join(draw.choices(vocabulary, k=draw.randrange(60)))) for n in range(40)]
    for n, (_, text) in enumerate(items[:35]):
        cut = (text or "").split()[draw.randrange(3) :]
        docs.append((100 + n, f"{docs[n][1]}, {'-'.join(cut).upper()}! {docs[n][1]}"))
    docs += [(200, None), (201, ""), (None, items[1][1]), docs[50], (202, "The " * 5000)]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, items string, place int")
    benchmark = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc string")
    found = phrases.contamination(table, benchmark).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found), key=str) == plain_hits(docs, items)


def test_near_matches_have_rare_words_in_place_but_no_passage(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, item), (2, item.replace("six", "six and a half")), (3, "twelve of one, ten of two"), (4, "nothing")]
    found = phrases.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r["doc_id"]: (len(r["items"]), r["n_near"]) for r in found.collect()} == {1: (1, 0), 2: (0, 1), 3: (0, 0), 4: (0, 0)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert phrases.contamination(docs.limit(0), items).isEmpty()
    assert [tuple(r) for r in phrases.contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [], 0)]


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_documents(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    docs, items = ([tuple(r.values()) for r in pq.read_table(f"{path}/{t}.parquet", columns=c).to_pylist()] for t, c in (("documents", ["doc_id", "text"]), ("benchmark", ["item_id", "text"])))
    want = [(d, n, hit, len(of), hashlib.sha256(",".join(of).encode()).hexdigest(), hit > 0) for d, n, hit, of in plain_hits(docs, items)]
    found = [tuple(r)[:6] for r in phrases.contaminated_documents(spark, path).collect()]
    assert sorted(found, key=str) == sorted(want, key=str) and any(w[5] for w in want)
