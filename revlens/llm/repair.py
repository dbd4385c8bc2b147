"""Structure repair of conversations: the cheapest edits that make turns alternate.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Blank and repeated turns must go; every other
turn may stay, change its role or go, and empty turns may be inserted.

The edits of a conversation form a lattice: a node is a number of turns read
and the state of the turns written, an arc is an edit with its integer cost.
An auction finds the shortest paths: a path grows along arcs that cost no more
than the drop in price, and shrinks and raises its last node's price where
there is none.  Once all prices have settled, the arcs whose cost equals the
drop in price are exactly those on shortest paths, and following the first
letter at every node gives the least of the cheapest edit strings.

Long conversations are cut into slices.  Each slice is solved for all states
at its two ends, and the slices' choices are put together by cost.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.places import joined_sha256, sliced
from revlens.llm.staging import staged

SPACE = " \t\n\x0b\x0c\r"

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 2, 3, 2, 1
NEVER = 1 << 40

#: States of the written turns: none, a system turn alone, last turn by the user, last turn by the assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The role that continues each state, and the state it leads to.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (USER, USER, ASSISTANT, USER)
#: Insertions that complete a conversation ending in each state.
TAILS = ("", "II", "I", "")

#: One letter per turn: its role's initial (o: any other), in capitals if cut short, a digit if it must go.
KINDS = "suaoSUAO1234"
LEGAL_PAIRS = ("su", "ua", "au")


def edits(kind: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits possible before or on a turn: (letter, cost, turns read, state after), by letter."""
    found = [("D", DELETE, 1, state), ("I", INSERT, 0, NEXT_STATE[state])]
    if kind.isdigit():
        return found
    extra = CUT_SHORT if kind.isupper() else 0
    if kind.lower() == NEXT_ROLE[state][0]:
        found.append(("K", KEEP + extra, 1, NEXT_STATE[state]))
    elif kind.lower() == "s" and state == EMPTY:
        found.append(("K", KEEP + extra, 1, SYSTEM))
    found.append(("R", REROLE + extra, 1, NEXT_STATE[state]))
    return found


def settled_prices(kinds: str, goal: int) -> list[list[int]]:
    """Price of every node: the cost of the cheapest edits from it to the end of the slice in state ``goal``.

    Origins are taken from the last turn back, so a path ends as soon as it
    meets a node settled earlier, and no price rises more than a few times.
    """
    # A written user or assistant turn can't be taken back.
    start = [0, 0, 0, 0] if goal >= USER else [0, 0, NEVER, NEVER]
    prices = [list(start) for _ in kinds] + [[0 if state == goal else NEVER for state in range(4)]]
    settled = [[price == NEVER for price in column] for column in prices]
    settled[-1] = [True] * 4
    for origin in ((turn, state) for turn in reversed(range(len(kinds))) for state in range(4)):
        path = [] if settled[origin[0]][origin[1]] else [origin]
        while path:
            turn, state = path[-1]
            price, node = min((cost + prices[turn + read][after], (turn + read, after)) for _, cost, read, after in edits(kinds[turn], state))
            if price >= NEVER:
                prices[turn][state], settled[turn][state] = NEVER, True
                path.pop()
            elif prices[turn][state] < price:
                prices[turn][state] = price
                if len(path) > 1:
                    path.pop()
            elif settled[node[0]][node[1]]:
                for turn, state in path:
                    settled[turn][state] = True
                path = []
            else:
                path.append(node)
    return prices


def first_path(kinds: str, prices: list[list[int]], state: int) -> str:
    """The least string of edits along arcs whose cost equals the drop in price."""
    turn, letters = 0, []
    while turn < len(kinds):
        letter, _, read, state = next(e for e in edits(kinds[turn], state) if e[1] + prices[turn + e[2]][e[3]] == prices[turn][state])
        letters.append(letter)
        turn += read
    return "".join(letters)


@lru_cache(maxsize=1 << 12)
def slice_choices(kinds: str) -> list[dict]:
    """Cheapest edits of a slice for every pair of states at its ends.

    No string of a slice begins another, as insertions after its last turn
    belong to the next slice; so their order holds whatever follows.
    """
    found = []
    for end in range(4):
        prices = settled_prices(kinds, end)
        found += [
            {"start": start, "end": end, "cost": prices[0][start], "letters": first_path(kinds, prices, start)}
            for start in range(4)
            if prices[0][start] < NEVER
        ]
    return sorted(found, key=lambda choice: choice["letters"])


FAULTS = ("blank", "duplicate", "truncated")
CHOICES = "array<struct<start:int,end:int,cost:long,letters:string>>"
STEPS = "array<struct<slice:long,start:int,end:int,last:boolean>>"
WRITTEN = "array<struct<read:int,role:string>>"


def cheapest_steps(slices: list) -> list[dict]:
    """States at the ends of each slice on the cheapest way through a conversation.

    ``slices`` hold (slice, choices) in order, the choices (start, end, cost)
    by their letters; of equally cheap ones the first is taken.
    """
    ahead = {state: INSERT * len(tail) for state, tail in enumerate(TAILS)}
    ways = []
    for _, choices in reversed(slices):
        best: dict[int, tuple[int, int]] = {}
        for choice in choices:
            cost = choice["cost"] + ahead[choice["end"]]
            if cost < best.get(choice["start"], (NEVER, 0))[0]:
                best[choice["start"]] = (cost, choice["end"])
        ahead = {state: best.get(state, (NEVER, 0))[0] for state in range(4)}
        ways.append(best)
    state, steps = EMPTY, []
    for (number, _), best in zip(slices, reversed(ways)):
        steps.append({"slice": number, "start": state, "end": best[state][1], "last": False})
        state = best[state][1]
    steps[-1]["last"] = True
    return steps


def written_turns(kinds: str, letters: str, state: int) -> list[dict]:
    """Turns that a string of edits writes: place of the turn read (null: inserted) and its new role (null: as it was)."""
    turn, written = 0, []
    for letter in letters:
        if letter != "D":
            kept = letter == "K"
            written.append({"read": None if letter == "I" else turn, "role": None if kept else NEXT_ROLE[state]})
            state = SYSTEM if kept and kinds[turn] in "sS" else NEXT_STATE[state]
        turn += letter != "I"
    return written


def judged_turns(turns: DataFrame) -> DataFrame:
    """Every turn without its text: its place, its first fault and its kind (see ``KINDS``)."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    role = F.coalesce("role", F.lit(""))
    light = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.left("text", F.lit(64)).alias("opening"),
        F.xxhash64(role, F.coalesce("text", F.lit(""))).alias("content"),
        (text == "").alias("blank"),
        (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("cut_short"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("opening"), F.col("content")]
    rows = sliced(light, "conv_id", order).drop("opening")
    first = rows.groupBy("conv_id", "content").agg(F.min("at").alias("at")).withColumn("first", F.lit(True))
    rows = rows.join(first, ["conv_id", "content", "at"], "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut_short"), "truncated")
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    kind = F.when(fault.isNull(), letter).when(fault == "truncated", F.upper(letter)).otherwise(F.translate(letter, "suao", "1234"))
    return rows.select("conv_id", "slice", "at", "turn", "content", fault.alias("fault"), kind.alias("kind"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report and repaired turns of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, nulls first; turns of equal number by role and
    text.  Of a turn's faults the first counts: ``blank`` (no visible
    character, or null), ``duplicate`` (role and text came before),
    ``truncated`` (no full stop, question or exclamation mark at the end).

    The report has one row per conversation: ``gaps`` in the turn numbers, the
    faults, ``illegal`` neighbours, and the ``cost`` and letters (``audit``) of
    the cheapest edits: K keeps a turn, R changes its role, D deletes it, I
    inserts an empty one.  A null role is no legal role.

    Repaired turns have (conv_id, slice, step, role, text), ordered by slice
    and step.  Turns without a ``conv_id`` belong to no conversation and are
    left out; other columns are ignored; no turns give empty tables.
    """
    rows = staged(judged_turns(turns), "judged")
    kinds = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "kind"))), lambda t: t["kind"]), "")
    slices = rows.groupBy("conv_id", "slice").agg(F.min("at").alias("first_at"), kinds.alias("kinds"))
    slices = staged(slices.withColumn("choices", F.udf(lambda kinds: slice_choices(kinds), CHOICES)("kinds")), "choices")

    costs = F.transform("choices", lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), c["cost"].alias("cost")))
    ways = slices.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("slice", costs.alias("choices")))).alias("slices"))
    steps = ways.select("conv_id", F.inline(F.udf(lambda slices: cheapest_steps(slices), STEPS)("slices")))
    chosen = F.filter("choices", lambda c: (c["start"] == F.col("start")) & (c["end"] == F.col("end")))[0]
    tail = F.when(F.col("last"), F.array(*map(F.lit, TAILS))[F.col("end")]).otherwise("")
    before = F.lag(F.right("kinds", F.lit(1)), 1, "").over(Window.partitionBy("conv_id").orderBy("slice"))
    initials = F.translate(F.concat(before, "kinds"), "SUAO1234", "suaosuao")
    solved = (
        slices.join(steps, ["conv_id", "slice"])
        .withColumn("initials", initials)
        .select(
            "conv_id", "slice", "first_at", "kinds", "start",
            F.concat(chosen["letters"], tail).alias("letters"),
            (chosen["cost"] + INSERT * F.length(tail)).alias("cost"),
            (F.length("initials") - 1 - F.regexp_count("initials", F.lit(f"(?={'|'.join(LEGAL_PAIRS)})."))).cast("long").alias("illegal"),
        )
    )
    solved = staged(solved, "solved")
    audits = solved.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("slice", "letters"))), lambda s: s["letters"]), "").alias("audit"),
    )
    numbers = rows.groupBy("conv_id", "turn").agg(*(F.count_if(F.col("fault") == f).alias(f) for f in FAULTS))
    faults = numbers.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"), *(F.sum(f).alias(f) for f in FAULTS)
    )
    report = faults.join(audits, "conv_id")

    written = solved.select("conv_id", "slice", "first_at", F.posexplode(F.udf(lambda *way: written_turns(*way), WRITTEN)("kinds", "letters", "start")).alias("step", "turn"))
    written = written.select("conv_id", "slice", "step", (F.col("first_at") + F.col("turn.read")).alias("at"), F.col("turn.role").alias("new_role"))
    places = written.join(rows.select("conv_id", "at", "content"), ["conv_id", "at"], "left")
    # A kept turn is the first with its role and text, so any turn with them has the text.
    texts = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "role", "text", F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("content")
    )
    texts = texts.groupBy("conv_id", "content").agg(F.max("role").alias("role"), F.max("text").alias("text"))
    repaired = places.join(texts, ["conv_id", "content"], "left").select(
        "conv_id", "slice", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report, repaired


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as lines ``role:text``: (conv_id, repaired_sha256)."""
    lines = repaired.select("conv_id", "slice", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return joined_sha256(lines, ["conv_id"], ["slice", "step"], "line", "\n", "repaired_sha256")
