"""Prefix tree of conversations, from whole sequences.

Identical conversations collapse into one weighted sequence.  The sequences
that begin no other are the leaves; every node of the tree is a prefix of one
of them, and what a node needs to know is a sum or minimum over the weighted
sequences that pass through it.

A prefix is named by its depth and two 64-bit hashes, each the exclusive-or of
hashes of (depth, turn): they follow from running values, so texts are read
once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.places import earlier_slices, joined_sha256, sliced, within_slice
from revlens.llm.staging import staged

NODE = ["depth", "hash_a", "hash_b"]
ROOT = [f"0L {c}" for c in NODE]
#: The root is on every sequence's way, ahead of its slices of turns.
ROOT_SLICE = "-1L slice"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns without texts: (conv_id, slice, at, depth, hash_a, hash_b, bytes), hashes of this turn alone."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    light = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.left(text, F.lit(64)).alias("opening"),
        F.xxhash64(role, text).alias("turn_a"),
        F.xxhash64(text, role).alias("turn_b"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("opening"), F.col("turn_a")]
    rows = sliced(light, "conv_id", order)
    before = rows.groupBy("conv_id", "slice").agg(F.count("*").alias("rows"))
    before = before.select("conv_id", "slice", F.coalesce(F.sum("rows").over(earlier_slices("conv_id")), F.lit(0)).alias("before"))
    depth = F.col("before") + F.row_number().over(Window.partitionBy("conv_id", "slice").orderBy("at"))
    rows = rows.join(before, ["conv_id", "slice"]).withColumn("depth", depth)
    hashes = [F.xxhash64("depth", f"turn_{h}").alias(f"hash_{h}") for h in "ab"]
    return staged(rows.select("conv_id", "slice", "at", "depth", *hashes, "bytes"), "numbered")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    A node has its smallest member's ``conv_id``, its ``depth``,
    ``parent_conv_id``, ``n_convs`` members, ``n_children``, ``n_leaves`` below
    it, ``saved_tokens`` (bytes of text that its subtree stores once instead of
    once per member) and ``ends_sha256``, a digest of the ids that end there.

    Turns go by ``turn``, nulls first, then by role and text; a null role or
    text counts as empty.  ``conversations`` lists ids that count even without
    turns; they end at the root.  Turns without a ``conv_id`` are left out,
    other columns are ignored, and no conversations give an empty tree.
    """
    rows = numbered_turns(turns)
    every = Window.partitionBy("conv_id")
    parts = rows.groupBy("conv_id", "slice").agg(
        F.max("depth").alias("depth"), F.bit_xor("hash_a").alias("hash_a"), F.bit_xor("hash_b").alias("hash_b"), F.sum("bytes").alias("bytes")
    )
    earlier = earlier_slices("conv_id")
    parts = staged(
        parts.select(
            "conv_id",
            "slice",
            *(F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c, f in (("hash_a", F.bit_xor), ("hash_b", F.bit_xor), ("bytes", F.sum))),
            F.max("depth").over(every).alias("depth"),
            F.bit_xor("hash_a").over(every).alias("hash_a"),
            F.bit_xor("hash_b").over(every).alias("hash_b"),
            F.sum("bytes").over(every).alias("whole"),
        ),
        "parts",
    )
    ends = parts.select("conv_id", *NODE, "whole").distinct()
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.selectExpr("conv_id", *ROOT, "0L whole"))
    ends = staged(ends, "ends")
    sequences = staged(ends.groupBy(*NODE, "whole").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id")), "sequences")

    # The turns of one conversation per sequence, with running hashes and the bytes from each turn on.
    kept = parts.join(sequences.select("conv_id", "weight"), "conv_id")
    kept = kept.select("conv_id", "slice", "weight", "whole", *(c for c in parts.columns if c.endswith("_before")))
    upto = within_slice("conv_id")
    turn = rows.join(kept, ["conv_id", "slice"]).select(
        "conv_id", "slice", "weight", "depth", "bytes",
        *(F.bit_xor(h).over(upto).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in ("hash_a", "hash_b")),
        *(F.col(h).alias(f"own_{h}") for h in ("hash_a", "hash_b")),
        (F.col("whole") - F.col("bytes_before") - F.sum("bytes").over(upto) + F.col("bytes")).alias("rest"),
    )
    parent = F.struct((F.col("depth") - 1).alias("depth"), *(F.col(h).bitwiseXOR(F.col(f"own_{h}")).alias(h) for h in ("hash_a", "hash_b")))
    root = sequences.selectExpr("conv_id", ROOT_SLICE, "weight", *ROOT, "0L bytes", "whole rest")
    prefixes = staged(turn.withColumn("parent", parent).drop("own_hash_a", "own_hash_b").unionByName(root, allowMissingColumns=True), "prefixes")

    # A sequence with a node right below its last one is a proper prefix of another; the rest are leaves.
    inner = prefixes.select("parent.*").distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id")
    places = parts.select("conv_id", "slice").unionByName(sequences.selectExpr("conv_id", ROOT_SLICE))
    leaf_places = staged(places.join(leaves, "conv_id").withColumn("leaf", F.lit(True)), "leaves")

    # Each node belongs to the smallest leaf below it, so a leaf's own nodes are the last ones on its way.
    nodes = staged(
        prefixes.join(leaf_places, ["conv_id", "slice"], "left")
        .groupBy(*NODE)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            F.count("leaf").alias("n_leaves"),
            F.sum(F.col("weight") * F.col("rest")).alias("told"),
            F.max("bytes").alias("bytes"),
            F.max("parent").alias("parent"),
            F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("owner"),
        ),
        "nodes",
    )
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.sum("bytes").alias("owned"))
    stored = (
        prefixes.join(leaf_places.join(owned, "conv_id"), ["conv_id", "slice"])
        .groupBy(*NODE)
        .agg(F.sum(F.least("rest", "owned")).alias("stored"))
    )
    children = nodes.where("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("n_children")).select("parent.*", "n_children")
    above = nodes.select(F.struct(*NODE).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ids = ends.select(*NODE, "conv_id", F.col("conv_id").cast("string").alias("id"))
    listed = joined_sha256(ids, NODE, ["conv_id"], "id", ",", "ends_sha256")
    # A node with a large share of all children makes the parent join skewed; adaptive execution splits its rows.
    tree = nodes.join(stored, NODE).join(children, NODE, "left").join(listed, NODE, "left").join(above, "parent", "left")
    return tree.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        (F.col("told") - F.col("stored")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
