"""Document quality as a Bradley-Terry ranking.

Every pair of a good and a poor labelled document is a contest that the good
one wins.  The chance of winning is the logistic function of the difference of
two document scores, and scores are linear in features of the text alone, so
the weights come from a logistic regression on feature differences.  The
score's quantile at the labelled share of poor documents is the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.language import held_out

LEARNING_ROWS = 20_000
PARTNERS = 8
RIDGE = 1e-3
CLASSES = 9
EDGES = CLASSES * CLASSES
FEATURES = EDGES + 6


def byte_classes() -> np.ndarray:
    """Class of each byte value: other, lower, upper, digit, blank, line end, comma-like, symbol, beyond ASCII."""
    kinds = np.zeros(256, dtype=np.int64)
    for kind, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:'"), 1):
        kinds[list(members)] = kind
    kinds[[c for c in range(33, 127) if kinds[c] == 0]] = 7
    kinds[128:] = 8
    return kinds


KINDS = byte_classes()


def features(text: str | None) -> np.ndarray:
    """Shares of neighbouring byte classes, and measures of length and repetition; zeros for an empty text."""
    data = (text or "").encode()
    out = np.zeros(FEATURES)
    if not data:
        return out
    kinds = KINDS[np.frombuffer(data, dtype=np.uint8)]
    out[:EDGES] = np.bincount(kinds[:-1] * CLASSES + kinds[1:], minlength=EDGES) / len(data)
    words, lines = data.split(), data.split(b"\n")
    distinct = len(set(words))
    out[EDGES:] = (
        np.log1p(len(words)),
        len(data) / (1 + len(words)) / 10,
        distinct / (1 + len(words)),
        np.log1p(distinct) / np.log1p(1 + len(words)),
        len(set(lines)) / len(lines),
        sum(map(len, set(lines))) / len(data),
    )
    return out


@dataclass(frozen=True)
class Ranking:
    """Weights of standardised features, and the threshold and scale that map a rank score to (0, 1)."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0
    scale: float = 1.0

    def rank(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.spread, -8, 8) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((self.rank(rows) - self.threshold) / self.scale, -30, 30)))


def fit_ranking(rows: np.ndarray, good: np.ndarray, partners: int = PARTNERS, seed: int = 11) -> Ranking:
    """Fit on preference pairs: every row against ``partners`` random rows of the other label.

    Without rows of both labels nothing can be preferred and every score is 0.5.
    """
    if good.all() or not good.any():
        return Ranking(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES))
    spread = rows.std(axis=0)
    model = Ranking(rows.mean(axis=0), np.where(spread > 1e-9, spread, 1.0), np.zeros(FEATURES))
    scaled = np.clip((rows - model.mean) / model.spread, -8, 8)
    draw = np.random.default_rng(seed)
    winners, losers = np.flatnonzero(good), np.flatnonzero(~good)
    won = np.concatenate([np.repeat(winners, partners), draw.choice(winners, len(losers) * partners)])
    lost = np.concatenate([draw.choice(losers, len(winners) * partners), np.repeat(losers, partners)])
    weights = np.zeros(FEATURES)
    for _ in range(25):  # Newton steps on the ridge-penalised logistic loss
        slope, curve = RIDGE * weights, RIDGE * np.eye(FEATURES)
        for a in range(0, len(won), 50_000):
            gap = scaled[won[a : a + 50_000]] - scaled[lost[a : a + 50_000]]
            miss = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
            slope = slope - miss @ gap / len(won)
            curve = curve + (gap * (miss * (1 - miss))[:, None]).T @ gap / len(won)
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    ranks = scaled @ weights
    threshold = float(np.quantile(ranks, (~good).mean(), method="midpoint"))
    return Ranking(model.mean, model.spread, weights, threshold, float(ranks.std() / 4) or 1.0)


def learn_ranking(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = LEARNING_ROWS
) -> Ranking:
    """Fit on at most ``rows`` labelled documents, drawn by the hash of their id.

    Null labels teach nothing; contradicting labels of one id count as their mean, rounded.
    """
    drawn = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg((F.avg(label_col) >= 0.5).alias("good"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(rows)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "_id")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["_id"], "good": batch["good"], "row": [features(t).tolist() for t in batch["text"]]})

    id_type = drawn.schema["_id"].dataType.simpleString()
    found = texts.mapInPandas(measure, f"id {id_type}, good boolean, row array<double>").toArrow().to_pandas()
    if found.empty:
        return fit_ranking(np.zeros((0, FEATURES)), np.zeros(0, dtype=bool))
    found = found.sort_values("id", kind="stable")
    return fit_ranking(np.array(found["row"].tolist()), found["good"].to_numpy(dtype=bool))


def quality(text: Column | str, ranking: Ranking) -> Column:
    """Quality score of each whole text, from 0 to 1; 0.5 is the threshold.  Null counts as empty."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(ranking.score(np.array([features(t) for t in texts]).reshape(-1, FEATURES)))

    return run(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    ranking = learn_ranking(docs, labels.where(~held_out("doc_id", 3, 1)))
    scored = docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), quality("text", ranking).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
