"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revlens.sources.store import store_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder, not made yet, that every executor can reach and no other run uses."""
    return f"{store_root(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: its lineage ends there, and joins know its size."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
