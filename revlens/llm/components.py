"""Connected components by contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: (node, component).

    ``links`` are pairs (src, dst) of numbers, in either direction.  In every
    round each node joins the neighbour that comes first in a pseudorandom
    order of that round, and the links are redrawn between the joined nodes.
    The links shrink geometrically, so dense groups cost little more than
    their links are many, and long chains need few rounds.
    """
    both = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = staged(both.where("src <> dst").distinct(), "edges")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():

        def turn(node: str, number: int = len(rounds)) -> Column:
            return F.struct(F.xxhash64(F.lit(number), node), F.col(node).alias("node"))

        first = F.least(F.min(turn("dst")), F.min(turn("src")))
        joined = staged(edges.groupBy("src").agg(first.alias("first")).select(F.col("src").alias("node"), F.col("first.node").alias("parent")), "joined")
        rounds.append(joined)
        redrawn = edges.join(joined.select(F.col("node").alias("src"), F.col("parent").alias("a")), "src").join(
            joined.select(F.col("node").alias("dst"), F.col("parent").alias("b")), "dst"
        )
        edges = staged(redrawn.where("a <> b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct(), "edges")
    if not rounds:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    labels = rounds.pop()
    while rounds:
        later = labels.select(F.col("node").alias("parent"), F.col("parent").alias("last"))
        labels = rounds.pop().join(later, "parent", "left").select("node", F.coalesce("last", "parent").alias("parent"))
    labels = staged(labels, "labels")
    smallest = labels.groupBy("parent").agg(F.min("node").alias("component"))
    return labels.join(smallest, "parent").select("node", "component")
