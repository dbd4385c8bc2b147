"""Near-duplicate documents by SimHash and Golay-code fuzzy hashing.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its
word shingles.  Fingerprints that differ in at most three bits link their
documents.  To find such pairs without comparing all of them, the 64 bits are
cut into three segments: three errors leave at least two segments with at most
one error each.  The perfect Golay code (23 data bits, 12 of them free, every
word within three bits of exactly one codeword) maps a segment to a codeword
index, and a segment one bit away always decodes to one of at most six
indices.  Joining on the indices of two segments therefore finds every link,
and the exact bit distance then verifies it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import components
from revlens.sources.store import cut_lineage

SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # (first bit, bits)
PAIRS = ((0, 1), (0, 2), (1, 2))
GOLAY_GENERATOR = 0b101011100011
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + size - 1]
        grams = zip(*(part[i:] for i in range(size)), strict=False)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), dtype=np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """Column of SimHash fingerprints (bigint, never null) of whole texts."""

    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return run(text)


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and the high 11 bits of a word, and the error pattern of each syndrome."""
    bits = []
    for position in range(23):
        rest = 1 << position
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GOLAY_GENERATOR << (high - 11)
        bits.append(rest)

    def syndromes(columns: list[int]) -> np.ndarray:
        table = np.zeros(1, dtype=np.int64)
        for column in columns:
            table = np.concatenate([table, table ^ column])
        return table

    errors = np.zeros(1 << 11, dtype=np.int64)
    for i in range(23):
        errors[bits[i]] = 1 << i
        for j in range(i):
            errors[bits[i] ^ bits[j]] = 1 << i | 1 << j
            for k in range(j):
                errors[bits[i] ^ bits[j] ^ bits[k]] = 1 << i | 1 << j | 1 << k
    return syndromes(bits[:12]), syndromes(bits[12:]), errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """12-bit index of the Golay codeword nearest to each 23-bit word."""
    low, high, errors = golay_tables()
    return (words ^ errors[low[words & 0xFFF] ^ high[words >> 12]]) >> 11


def near_indices(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices of each word and of its one-bit neighbours, and a mask that keeps each index once."""
    flips = np.concatenate([[0], 1 << np.arange(width)])
    found = np.sort(codeword_index(words[:, None] ^ flips[None, :]), axis=1)
    first = np.ones(found.shape, dtype=bool)
    first[:, 1:] = found[:, 1:] != found[:, :-1]
    return found, first


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join keys of fingerprints as (row, key, side).

    For a pair of segments, side 0 varies the first and side 1 the second, so
    two fingerprints with at most one error in each segment meet in a key
    whichever of them takes which side.
    """
    unsigned = prints.view(np.uint64)
    parts = [((unsigned >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    own = [codeword_index(p) for p in parts]
    near = [near_indices(p, width) for p, (_, width) in zip(parts, SEGMENTS, strict=True)]
    rows, keys, sides = [], [], []
    for number, (a, b) in enumerate(PAIRS):
        for side, (all_keys, mask) in enumerate(
            ((near[a][0] << 12 | own[b][:, None], near[a][1]), (own[a][:, None] << 12 | near[b][0], near[b][1]))
        ):
            row, column = np.nonzero(mask)
            rows.append(row)
            keys.append(number << 24 | all_keys[row, column])
            sides.append(np.full(len(row), side))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(sides)


def linked_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (src, dst) of distinct fingerprints at most ``max_bits`` (3 or fewer) bits apart.

    ``prints`` has one column ``fingerprint`` of distinct values.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the segment scheme covers bit distances from 0 to 3")

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(dtype=np.int64)
            row, key, side = segment_keys(values)
            yield pd.DataFrame({"fingerprint": values[row], "key": key, "side": side})

    keys = cut_lineage(prints.mapInPandas(expand, "fingerprint long, key int, side int"))
    left = keys.where("side = 0").select("key", F.col("fingerprint").alias("src"))
    right = keys.where("side = 1").select("key", F.col("fingerprint").alias("dst"))
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits
    return left.join(right, (left["key"] == right["key"]) & (F.col("src") < F.col("dst")) & near).select("src", "dst").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Near-duplicate group of every row: (``id_col``, fingerprint, component_id).

    ``component_id`` is the smallest id among all rows reachable through links,
    the row itself included.  Words are split at ASCII white space after
    lower-casing A-Z.  Null, empty and blank texts have fingerprint 0 and link
    like any other; rows that repeat an id or a text each keep their row; a
    null id never becomes a component's id unless all its ids are null; an
    empty table gives an empty result.
    """
    prints = cut_lineage(docs.select(F.col(id_col).alias("_id"), simhash(F.col(text_col), shingle).alias("fingerprint")))
    groups = prints.groupBy("fingerprint").agg(F.min("_id").alias("first_id"))
    links = cut_lineage(linked_fingerprints(groups.select("fingerprint"), max_bits))
    joined = components(links).withColumnRenamed("node", "fingerprint")
    members = groups.join(joined, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = cut_lineage(members.join(smallest, "component").select("fingerprint", "component_id"))
    return prints.join(labelled, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs, shingle=3, max_bits=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
