"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and all but the
last return a table with the documents' columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm import language, mixing, packing, secret_scan, simhash
from revlens.llm.staging import new_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or a narrow margin between two languages."""
    found = language.language("text", language.learn_dictionaries(docs))
    return docs.withColumn("_found", found).where("_found.accepted").drop("_found")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group, once if its row is repeated.

    It is the one with the smallest id; rows without an id come last, and the
    text's hash decides between rows that share an id.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn("_key", key)
    kept = simhash.near_duplicates(keyed, "_key", shingle=3, max_bits=3).select(F.col("component_id").alias("_key")).distinct()
    repeats = Window.partitionBy("_key").orderBy("_key")
    rows = keyed.join(kept, "_key", "left_semi").withColumn("_row", F.row_number().over(repeats))
    return rows.where("_row = 1").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; ``n_chars`` follows the new text."""
    findings, _ = secret_scan.scan_versions(docs, path_col="doc_id")
    found = findings.where(F.size("spans") > 0).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).distinct()
    rows = docs.withColumn("_blob", F.sha2(F.coalesce("text", F.lit("")), 256)).join(found, "_blob", "left")
    changed = F.col("_spans").isNotNull()
    clean = F.when(changed, secret_scan.redact(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    rows = rows.withColumn("text", clean)
    return rows.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts that the weighted mix draws, shard by shard; ``n_chars`` follows the text.

    Blocks have as many words as a training sequence has tokens, so that only
    documents at a block's edge are cut; their parts are documents of their own.
    """
    parts = mixing.mix(docs, block_words=packing.SEQUENCE).repartition("shard").sortWithinPartitions("shard", "slot", "place")
    return parts.select("row.*", "text").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids in sequences of at most 4,096."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is a table in the cluster's shared folder."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
