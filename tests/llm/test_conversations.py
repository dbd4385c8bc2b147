"""Conversation operators against plain versions; all turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from revlens.llm import places, repair, trie
from tests.llm.plain_conversations import in_order, plain_repair, plain_trie

TURNS = "conv_id long, turn long, role string, text string, slice string, at string"
ROLES = ("user", "assistant", "system", "tool", None)


def made_up_turns(seed: int, conversations: int, longest: int) -> list[tuple]:
    draw = random.Random(seed)
    texts = ["Is it open?", "Yes.", "No", "What now?", "Go on", "", " \n", None, "Stop! \t", "é", "Well."]
    rows = []
    for conv in range(conversations):
        for turn in range(draw.randrange(1, longest)):
            role = draw.choices((*ROLES, ("user", "assistant")[turn % 2]), (1, 1, 1, 1, 1, 9))[0]
            text = draw.choice(texts) if draw.random() < 0.5 else f"Turn {draw.randrange(10**6)}."
            rows.append((conv, draw.choice((turn, turn, turn + 1, None)), role, text, "x", "y"))
    return rows


@pytest.mark.parametrize("slice_rows", [places.SLICE_ROWS, 4])
def test_repairs_equal_the_cheapest_of_all_edits(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(places, "SLICE_ROWS", slice_rows)
    rows = made_up_turns(slice_rows, 60, 12)
    rows += [rows[0]] * 3 + [(None, 1, "user", "Without a conversation.", "x", "y")]
    report, repaired = repair.repair(spark.createDataFrame(rows, TURNS))
    found = {r["conv_id"]: r.asDict() for r in report.join(repair.repaired_digests(repaired), "conv_id", "left").collect()}
    groups = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        groups[conv].append((turn, role, text))
    del groups[None]
    assert found.keys() == groups.keys()
    for conv, turns in groups.items():
        want = plain_repair(turns)
        if not set(want["audit"]) - {"D"}:
            want["repaired_sha256"] = None
        assert {k: found[conv][k] for k in want} == want, turns


def test_a_long_conversation_is_solved_in_slices(spark):
    turns = 3 * places.SLICE_ROWS
    rows = spark.range(turns).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    report, repaired = repair.repair(rows.where("turn <> 5"))
    assert [(r["cost"], r["gaps"], len(r["audit"])) for r in report.collect()] == [(2, 1, turns)]
    assert repaired.count() == turns and repaired.select("slice").distinct().count() >= 3


def test_no_turns_give_empty_tables(spark):
    report, repaired = repair.repair(spark.createDataFrame([], TURNS))
    assert report.isEmpty() and repaired.isEmpty() and repair.repaired_digests(repaired).isEmpty()


@pytest.mark.parametrize("slice_rows", [places.SLICE_ROWS, 2])
def test_every_prefix_has_its_node(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(places, "SLICE_ROWS", slice_rows)
    draw = random.Random(slice_rows)
    rows = [
        (conv, draw.choice((turn, turn, None)), draw.choice(("user", None, "assistant")), draw.choice(("a", "bé", None, "")), "x", "y")
        for conv in range(50)
        for turn in range(draw.randrange(1, 7))
    ]
    rows += [(100 + copy, turn, *row[2:]) for copy in range(20) for turn, row in enumerate(rows[:9])] + [(None, 1, "user", "a", "x", "y")]
    groups = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        groups[conv].append((turn, role or "", text or ""))
    del groups[None]
    sequences = {conv: [t[1:] for t in in_order(turns)] for conv, turns in groups.items()} | {900: [], 901: []}
    listed = spark.createDataFrame([(c,) for c in (*sequences, None)], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS), listed).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_trie(sequences), key=str)


def test_no_conversations_give_an_empty_tree(spark):
    none = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(none).isEmpty() and trie.prefix_trie(none, none).isEmpty()
