"""Conversation repair and prefix trees for one machine, in the plainest form; the operators must agree with them."""

from __future__ import annotations

import hashlib
import re
from functools import cache

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")


def in_order(rows: list[tuple]) -> list[tuple]:
    """(turn, role, text) rows by turn, nulls first, then role and text."""
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))


def plain_repair(rows: list[tuple]) -> dict:
    """Report of one conversation of (turn, role, text) rows."""
    rows = in_order(rows)
    seen, faults = set(), []
    for _, role, text in rows:
        visible = VISIBLE.findall(text or "")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)

    @cache
    def best(turn: int, written: str, inserted: int) -> tuple[int, str, tuple]:
        """Cheapest (cost, letters, lines) from here; ``written`` holds the first and last initials."""
        ways = []
        if turn == len(rows) and (written == "" or written[-1] == "a"):
            ways.append((0, "", ()))
        after = {"": ("s", "u"), "s": ("u",)}.get(written, ("a",) if written[-1:] == "u" else ("u",))

        def add(cost: int, letter: str, line: tuple, turn: int, written: str, inserted: int) -> None:
            rest = best(turn, written, inserted)
            ways.append((cost + rest[0], letter + rest[1], line + rest[2]))

        for role in ("user", "assistant"):
            if role[0] in after and inserted < 2:
                add(2, "I", (f"{role}:",), turn, role[0], inserted + 1)
        if turn < len(rows):
            _, role, text = rows[turn]
            add(3, "D", (), turn + 1, written, 0)
            extra = faults[turn] == "truncated"
            if faults[turn] in (None, "truncated"):
                if (role or "-")[0] in after:
                    add(extra, "K", (f"{role}:{text}",), turn + 1, role[0], 0)
                for new in ("user", "assistant"):
                    if new[0] in after:
                        add(2 + extra, "R", (f"{new}:{text}",), turn + 1, new[0], 0)
        return min(ways, default=(1 << 30, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = [t for t, _, _ in rows if t is not None]
    initials = [(role or "-")[:1] for _, role, _ in rows]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def plain_trie(sequences: dict[int, list[tuple]]) -> list[tuple]:
    """One row per distinct prefix of the (role, text) sequences, keyed by conversation id."""
    members: dict[tuple, list[int]] = {(): []}
    for conv, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(sequences[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found.append(
            (convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
        )
    return found
