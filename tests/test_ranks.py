"""Grouped medians against Python's."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

from revlens.operators.ranks import grouped_medians


def test_medians_equal_sorting(spark):
    draw = random.Random(3)
    rows = [(g, draw.choice((draw.randrange(2**47), draw.randrange(70_000), 5))) for g in "abcdefgh" for _ in range(draw.randrange(1, 60))]
    rows += [("one", 0), ("two", 1), ("two", 2**40), ("none", None), ("same", 7), ("same", 7), ("same", 7), (None, 4)]
    groups = defaultdict(list)
    for group, value in rows:
        if group and value is not None:
            groups[group].append(value)
    found = grouped_medians(spark.createDataFrame(rows, "g string, v long"), "g", "v").collect()
    assert {r["g"]: r["median"] for r in found} == {g: statistics.median(v) for g, v in groups.items()}
