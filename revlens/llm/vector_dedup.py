"""Near-duplicate embeddings by iterative quantisation and multi-index hashing.

A rotation learned from the data turns each vector into 64 balanced bits.  The
code is cut into four parts, each with a hash table: a vector is stored under
its own part and looked up under that part and its 16 one-bit neighbours.
Vectors that meet and whose whole codes are close are compared by the cosine
of the original vectors.

Groups of near copies may be large, so their pairs are never written out: the
comparison runs on blocks of a table's bucket, adds up each vector's links and
keeps a star of links per block, which is enough to join groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import components
from revlens.llm.staging import staged
from revlens.llm.vectors import matrix, usable, width_of

BITS = 64
PARTS = 4
PART_BITS = BITS // PARTS
CODE_DISTANCE = 16
LEARNING_ROWS = 20_000
ROTATION_STEPS = 50
BLOCK_ROWS = 1024


def learn_rotation(vectors: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (width x 64) whose signs are balanced bits with little quantisation loss."""
    width = vectors.shape[1]
    draw = np.random.default_rng(seed)
    mean = vectors.mean(axis=0) if len(vectors) else np.zeros(width)
    centred = vectors - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :BITS]
    # Narrow vectors get more bits than dimensions; the rest are random directions.
    axes = np.hstack([axes, draw.standard_normal((width, BITS - axes.shape[1])) / max(1, width) ** 0.5])
    projected = centred @ axes
    rotation = np.linalg.qr(draw.standard_normal((BITS, BITS)))[0]
    for _ in range(ROTATION_STEPS):
        signs = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(signs.T @ projected)
        rotation = (left @ right).T
    return mean, axes @ rotation


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their largest component so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny)


def close_parts(left: np.ndarray, right: np.ndarray, part: int) -> np.ndarray:
    """True where the codes of a row and a column differ in at most one bit of a part."""
    both = (left[:, None] ^ right[None, :]) >> np.uint64(part * PART_BITS) & np.uint64((1 << PART_BITS) - 1)
    return np.bitwise_count(both) <= 1


def stars(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id reachable through a block's links, for each row and column; own id without a link."""
    row_label, column_label = rows.copy(), columns.copy()
    most = np.iinfo(np.int64).max
    while True:
        next_column = np.minimum(column_label, np.where(linked, row_label[:, None], most).min(axis=0, initial=most))
        next_row = np.minimum(row_label, np.where(linked, next_column[None, :], most).min(axis=1, initial=most))
        if (next_row == row_label).all() and (next_column == column_label).all():
            return row_label, column_label
        row_label, column_label = next_row, next_column


def block_links(stored: pd.DataFrame, asked: pd.DataFrame, part: int, width: int, least: float) -> pd.DataFrame:
    """Links of stored with looked-up vectors of one bucket: (id, links, linked_id)."""
    ids, other_ids = stored["id"].to_numpy(), asked["id"].to_numpy()
    codes, other_codes = (f["code"].to_numpy().view(np.uint64) for f in (stored, asked))
    cosine = unit_rows(matrix(stored["vector"], width)) @ unit_rows(matrix(asked["vector"], width)).T
    linked = (cosine >= least) & (ids[:, None] != other_ids[None, :])
    linked &= close_parts(codes, other_codes, part)
    star, other_star = stars(linked, ids, other_ids)
    for earlier in range(part):  # a pair counts in the first table where it meets
        linked &= ~close_parts(codes, other_codes, earlier)
    found = pd.DataFrame(
        {
            "id": np.concatenate([ids, other_ids]),
            "links": np.concatenate([linked @ asked["copies"].to_numpy(), np.zeros(len(other_ids), dtype=np.int64)]),
            "linked_id": np.concatenate([star, other_star]),
        }
    )
    return found[(found["links"] > 0) | (found["linked_id"] != found["id"])]


def bucket_links(batches: Iterator[pd.DataFrame], width: int, least: float) -> Iterator[pd.DataFrame]:
    """Links in rows sorted by bucket and block, each block's stored rows before its look-ups."""
    unit, stored = None, []
    for batch in batches:
        for key, rows in batch.groupby(["part", "key", "block"], sort=False):
            if key != unit:
                unit, stored = key, []
            own = rows[~rows["asks"]]
            if len(own):
                stored.append(own)
            asked = rows[rows["asks"]]
            for start in range(0, len(asked), BLOCK_ROWS):
                if stored:
                    yield block_links(pd.concat(stored), asked.iloc[start : start + BLOCK_ROWS], key[0], width, least)


def near_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95) -> DataFrame:
    """Near-duplicate links of every vector: (``id_col``, n_links, component_id).

    ``n_links`` counts the other rows found with cosine of at least ``least``,
    equal vectors included; ``component_id`` is the smallest id reachable by
    links.  Pairs at the very threshold are found with a chance of about 94%,
    closer ones almost surely.  Null and zero vectors and those with null or
    non-finite components have no links.  Rows without an id keep their row,
    with no links and no component; shorter vectors count as ending in zeros.
    """
    width = width_of(df, vector_col)
    fit = usable(vector_col) & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull()
    rows = df.select(
        F.col(id_col).alias("id"),
        F.when(fit, F.struct(F.xxhash64(vector_col).alias("a"), F.hash(vector_col).alias("b"))).alias("same"),
        F.col(vector_col).alias("vector"),
    )
    distinct = staged(
        rows.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "vectors",
    )
    sample = distinct.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(LEARNING_ROWS).toArrow().to_pandas()
    mean, projection = learn_rotation(unit_rows(matrix(sample["vector"], width)))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signs = (unit_rows(matrix(batch["vector"], width)) - mean) @ projection >= 0
            yield pd.DataFrame({"id": batch["id"], "code": np.packbits(signs, axis=1).view(np.int64).ravel()})

    codes = staged(distinct.select("id", "vector").mapInPandas(encode, "id long, code long"), "vector-codes")
    parts = codes.select("id", "code", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    key = F.expr(f"int(shiftrightunsigned(code, part * {PART_BITS}) & {(1 << PART_BITS) - 1})")
    stored = parts.withColumn("key", key)
    flips = F.array(F.lit(0), *(F.lit(1 << bit) for bit in range(PART_BITS)))
    asked = stored.withColumn("key", F.explode(F.transform(flips, lambda flip: F.col("key").bitwiseXOR(flip))))

    def meeting(these: DataFrame, those: DataFrame) -> DataFrame:
        a, b = these.alias("a"), those.alias("b")
        close = F.bit_count(F.col("a.code").bitwiseXOR(F.col("b.code"))) <= CODE_DISTANCE
        same_bucket = (F.col("a.part") == F.col("b.part")) & (F.col("a.key") == F.col("b.key"))
        return a.join(b, same_bucket & (F.col("a.id") != F.col("b.id")) & close, "left_semi")

    stored, asked = staged(meeting(stored, asked), "vectors-stored"), staged(meeting(asked, stored), "vectors-asked")
    blocks = stored.groupBy("part", "key").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    stored = stored.join(blocks, ["part", "key"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    asked = asked.join(blocks, ["part", "key"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    both = stored.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True))).drop("blocks")
    dealt = both.join(distinct.select("id", "copies", "vector"), "id").repartition("part", "key", "block")
    found = staged(
        dealt.sortWithinPartitions("part", "key", "block", "asks").mapInPandas(
            lambda batches: bucket_links(batches, width, least), "id long, links long, linked_id long"
        ),
        "vector-links",
    )
    edges = found.where("id <> linked_id").select(F.col("id").alias("src"), F.col("linked_id").alias("dst")).distinct()
    joined = components(edges).withColumnRenamed("node", "id")
    per_vector = (
        distinct.select("same", "id", "copies")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(joined, "id", "left")
        .select(
            "same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
        )
    )
    return rows.join(staged(per_vector, "vector-groups"), "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding; the smallest id of each group is kept."""
    found = near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
