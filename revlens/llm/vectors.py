"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column | str) -> Column:
    """True for vectors that are not null and hold neither nulls nor non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def width_of(df: DataFrame, vector_col: str) -> int:
    """Components of the longest vector; shorter ones count as ending in zeros."""
    return df.agg(F.max(F.size(vector_col))).first()[0] or 0


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of vectors in double precision, padded with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out
