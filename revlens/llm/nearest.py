"""Exact top-k search by inner product with a vector-approximation file.

Components are scaled to integers, and each is also kept as a coarse cell.  A
query scans the cells first: they bound every inner product from above and
below.  Exact vectors are then read in the order of their bounds, and reading
stops when no bound left can reach the k-th best score.  Vectors and queries
travel in blocks, and every block of queries meets every block of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.vectors import matrix, usable, width_of

SCALE = 256
CELL = 8
BLOCK_ROWS = 2048
READ_AT_ONCE = 32
BLOCKS = "first long, ids binary, cells binary, exact binary"


def in_blocks(df: DataFrame, id_col: str, vector_col: str, width: int) -> DataFrame:
    """Rows packed into blocks of up to ``BLOCK_ROWS``: ids, coarse cells and scaled integers."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[start : start + BLOCK_ROWS]
                ids, exact = part["id"].to_numpy(dtype=np.int64), np.floor(SCALE * matrix(part["vector"], width))
                yield pd.DataFrame(
                    {"first": [ids[0]], "ids": [ids.tobytes()], "cells": [np.floor(exact / CELL).astype(np.float32).tobytes()], "exact": [exact.tobytes()]}
                )

    rows = df.where(F.col(id_col).isNotNull() & usable(vector_col))
    return rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).mapInPandas(run, BLOCKS)


def best_in_block(query: np.ndarray, exact: np.ndarray, ids: np.ndarray, upper: np.ndarray, slack: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of the k best vectors, reading exact ones from the highest bound down."""
    if len(upper) > k:
        certain = np.partition(upper, len(upper) - k)[len(upper) - k] - slack  # k vectors score at least this much
        order = np.flatnonzero(upper >= max(certain, np.finfo(float).min))
    else:
        order = np.flatnonzero(upper > -np.inf)
    order = order[np.argsort(-upper[order], kind="stable")]
    read, scores = order[:0], np.zeros(0)
    for start in range(0, len(order), READ_AT_ONCE):
        if len(read) == k and upper[order[start]] < scores[-1]:
            break
        more = order[start : start + READ_AT_ONCE]
        read, scores = np.concatenate([read, more]), np.concatenate([scores, exact[more] @ query])
        keep = np.lexsort((ids[read], -scores))[:k]
        read, scores = read[keep], scores[keep]
    return read, scores


def nearest(df: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows: (query_id, rank, vec_id, score).

    ``queries`` marks the query rows.  Components are floor(256 * x); ties go to
    the smaller id, and a query with fewer candidates gets them all.  Null
    vectors, vectors with null or non-finite components and rows without an id
    take no part, rows that share the query's id are not its candidates, and
    shorter vectors count as ending in zeros.
    """
    width = width_of(df, vector_col)
    spark = df.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = in_blocks(df, id_col, vector_col, width).withColumn("slot", F.pmod(F.hash("first"), F.lit(slots)))
    asked = in_blocks(df.where(queries), id_col, vector_col, width).select(
        F.col("ids").alias("query_ids"), F.col("exact").alias("query_exact"), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch.itertuples(index=False):
                query_ids, ids = np.frombuffer(tile.query_ids, dtype=np.int64), np.frombuffer(tile.ids, dtype=np.int64)
                query = np.frombuffer(tile.query_exact, dtype=np.float64).reshape(len(query_ids), width)
                exact = np.frombuffer(tile.exact, dtype=np.float64).reshape(len(ids), width)
                low = np.frombuffer(tile.cells, dtype=np.float32).reshape(len(ids), width).astype(np.float64) * CELL
                # A component is at most CELL - 1 above its cell's low end, which counts where the query is positive.
                upper = query @ low.T + (CELL - 1) * np.maximum(query, 0).sum(axis=1)[:, None]
                upper[query_ids[:, None] == ids[None, :]] = -np.inf
                slack = (CELL - 1) * np.abs(query).sum(axis=1)
                found = [best_in_block(q, exact, ids, u, s, k) for q, u, s in zip(query, upper, slack, strict=True)]
                yield pd.DataFrame(
                    {
                        "query_id": np.repeat(query_ids, [len(rows) for rows, _ in found]),
                        "vec_id": ids[np.concatenate([rows for rows, _ in found]).astype(np.int64)],
                        "score": np.concatenate([scores for _, scores in found]).astype(np.int64),
                    }
                )

    tiles = stored.join(asked, "slot").select("ids", "cells", "exact", "query_ids", "query_exact")
    best = tiles.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)
