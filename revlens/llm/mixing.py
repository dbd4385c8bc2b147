"""Mix document sources to target weights.

The words of every source are packed into fixed-length blocks.  The output is
a row of shards, and each shard draws how many of its slots every source gets:
a multinomial draw, conditioned on the totals of its group of shards so that
the whole mix meets its targets.  A source's slots, counted through all shards,
are mapped to its blocks by a pseudorandom permutation per pass over the
source, and slots and the texts' parts meet in a join on (source, block).  A
source's last slot takes only the words that its target still needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
WORDS = r"[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){1,%d}+"
BLOCK_WORDS = 64
SHARD_WORDS = 1 << 18
GROUP_SHARDS = 64
MAX_REPEATS = 3
MAX_SOURCES = 100_000
BUCKETS = 1024
SLOTS = "source_no int, block long, words long, shard long, slot long"


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: np.ndarray, weights: np.ndarray, max_repeats: float = MAX_REPEATS) -> np.ndarray:
    """Share of the total per source by weight, none above ``max_repeats`` times its size; the excess is shared again."""
    targets = np.zeros(len(sizes))
    caps = max_repeats * sizes.astype(float)
    open_ = sizes > 0
    left = float(sizes.sum())
    while open_.any():
        share = np.where(open_, left * weights / weights[open_].sum(), 0)
        over = open_ & (share > caps)
        if not over.any():
            return np.where(open_, share, targets)
        targets[over] = caps[over]
        left -= caps[over].sum()
        open_ &= ~over
    return targets


def permuted(index: np.ndarray, size: int, key: list[int]) -> np.ndarray:
    """Images of ``index`` under the permutation of range(size) that ``key`` picks.

    Four Feistel rounds permute the next even power of two, and indices that
    leave the range walk on until they are back in it.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    factors = np.random.default_rng(key).integers(1, 1 << 62, size=4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = index.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        high, low = out[walking] >> np.uint64(half), out[walking] & mask
        for factor in factors:
            high, low = low, high ^ (((low + np.uint64(1)) * factor >> np.uint64(64 - half)) & mask)
        out[walking] = high << np.uint64(half) | low
        walking = out >= np.uint64(size)
    return out.astype(np.int64)


def blocks_of_pass(within: np.ndarray, blocks: int, key: list[int]) -> np.ndarray:
    """Blocks at the places ``within`` one pass over a source: all but the last in pseudorandom order, then that one, which may be short."""
    out = within.copy()
    full = within < blocks - 1
    out[full] = permuted(within[full], blocks - 1, key)
    return out


@dataclass(frozen=True)
class Draw:
    """How many slots every source fills, and their draw shard by shard."""

    blocks: np.ndarray
    slots: np.ndarray
    last_words: np.ndarray  # what each source's last slot takes of its block
    block_words: int
    seed: int

    @classmethod
    def of(cls, sizes: np.ndarray, targets: np.ndarray, block_words: int, seed: int) -> Draw:
        """Slots that hold exactly the targets, rounded to words."""
        passes, rest = np.divmod(np.rint(targets).astype(np.int64), np.maximum(sizes, 1))
        blocks, partial = -(-sizes // block_words), -(-rest // block_words)
        last_words = np.where(rest > 0, rest - (partial - 1) * block_words, block_words)
        return cls(blocks, passes * blocks + partial, last_words, block_words, seed)

    @property
    def shard_slots(self) -> int:
        return max(1, SHARD_WORDS // self.block_words)

    @property
    def groups(self) -> int:
        return max(1, -(-int(self.slots.sum()) // (self.shard_slots * GROUP_SHARDS)))

    def shards(self, group: int) -> Iterator[pd.DataFrame]:
        """Blocks (source_no, block, words, shard, slot) drawn by each shard of one group of shards, in slots of random order."""
        # Cumulative shares give each group its part of every source's slots and its place among them.
        first = self.slots * group // self.groups
        left = self.slots * (group + 1) // self.groups - first
        draw = np.random.default_rng([self.seed, group])
        shard = group << 20
        while left.sum():
            counts = draw.multivariate_hypergeometric(left, min(self.shard_slots, int(left.sum())), method="marginals")
            drawn, words = [], []
            for source in np.flatnonzero(counts):
                number = first[source] + np.arange(counts[source])
                passes, within = np.divmod(number, self.blocks[source])
                drawn += [blocks_of_pass(within[passes == n], int(self.blocks[source]), [self.seed, int(source), int(n)]) for n in np.unique(passes)]
                words.append(np.where(number == self.slots[source] - 1, self.last_words[source], self.block_words))
            slot = np.random.default_rng([self.seed, shard]).permutation(int(counts.sum()))
            sources = np.repeat(np.arange(len(counts)), counts)
            yield pd.DataFrame({"source_no": sources, "block": np.concatenate(drawn), "words": np.concatenate(words), "shard": shard, "slot": slot})
            first, left, shard = first + counts, left - counts, shard + 1


def word_offsets(rows: DataFrame, counted: DataFrame) -> DataFrame:
    """Add ``start``: the words of the row's source that come before it, in an order fixed by the rows' content.

    ``counted`` has the same rows, without their texts.  Rows are ordered
    inside hash buckets, and one small row per bucket carries the sums on, so
    no source's rows meet in one task.
    """
    bucket = F.pmod(F.xxhash64("doc", "digest"), F.lit(BUCKETS)).alias("bucket")
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = counted.groupBy("source_no", bucket).agg(F.sum("size").alias("words"))
    sums = sums.select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bucket_start"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("doc", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.select("*", bucket)
        .withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(sums, ["source_no", "bucket"])
        .withColumn("start", F.col("bucket_start") + F.col("inside"))
        .drop("bucket", "bucket_start", "inside")
    )


def block_parts(placed: DataFrame, block_words: int) -> DataFrame:
    """Texts cut where blocks end: (source_no, block, place, start, row, text), ``place`` being the words of the block before the part."""
    skipped = F.pmod("start", F.lit(block_words)).cast("int")
    # Filling words stand for the part of the first block that other texts hold.
    pieces = F.regexp_extract_all(F.concat(F.repeat(F.lit("x "), skipped), "text"), F.lit(WORDS % block_words), F.lit(0))
    cut = placed.where("size > 0").select("source_no", "start", "row", skipped.alias("skipped"), F.posexplode(pieces).alias("number", "piece"))
    first = F.col("number") == 0
    return cut.select(
        "source_no",
        (F.floor(F.col("start") / block_words) + F.col("number")).alias("block"),
        F.when(first, F.col("skipped")).otherwise(0).alias("place"),
        "start",
        "row",
        F.when(first, F.col("piece").substr(2 * F.col("skipped") + 1, F.length("piece"))).otherwise(F.col("piece")).alias("text"),
    )


def rows_and_parts(
    docs: DataFrame, weight_cycle: tuple[float, ...], id_col: str, text_col: str, source_col: str, block_words: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """All rows, placed in their sources and without texts, and the parts that ``mix`` returns."""
    text = F.col(text_col)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(
        F.col(id_col).alias("doc"),
        F.col(source_col).alias("source"),
        word_count(text).alias("size"),
        F.xxhash64(text).alias("digest"),
        text.alias("text"),
        others.alias("row"),
    )
    sized = staged(rows.drop("text", "row"), "mix-sizes")
    spark = docs.sparkSession
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["size"] for r in found], dtype=np.int64)
    targets = capped_targets(sizes, np.resize(np.array(weight_cycle, dtype=float), len(found)))
    plan = Draw.of(sizes, targets, block_words, seed)

    table = spark.createDataFrame(
        [(n, r["source"], int(r["size"]), float(t)) for n, (r, t) in enumerate(zip(found, targets, strict=True))],
        "source_no int, source string, source_size long, target double",
    )

    def numbered(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(table), df["source"].eqNullSafe(table["source"])).drop("source")

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in batch["id"]:
                yield from plan.shards(int(group))

    # Drawn slots grow with the words, which Spark cannot tell from the range they come from: never broadcast them.
    drawn = spark.range(0, plan.groups, 1, min(plan.groups, 4096)).mapInPandas(draw, SLOTS).hint("merge")
    counted = numbered(sized)
    parts = block_parts(word_offsets(numbered(rows), counted), block_words).join(drawn, ["source_no", "block"]).where("place < words")
    before, after = WORDS.split("%d")
    needed = F.concat(F.lit(before), F.col("words") - F.col("place"), F.lit(after))
    parts = parts.withColumn("text", F.when(F.col("words") < block_words, F.regexp_substr("text", needed)).otherwise(F.col("text")))
    return word_offsets(counted, counted), parts.select("shard", "slot", "place", "source_no", "start", "row", "text")


def mix(
    docs: DataFrame,
    weight_cycle: tuple[float, ...] = (1, 2, 3),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
) -> DataFrame:
    """The mix of ``docs``: the parts of their texts that fill each slot of each shard.

    Sources in code-point order, null last, weigh as ``weight_cycle`` repeats.
    Together they get as many words as the input has, none more than three
    times its own, and each gets its target to the word.  Returns (shard, slot, place, source_no, start, row, text):
    a slot's parts follow each other by ``place``, ``row`` holds the other
    columns of the part's document, and ``start`` is the document's place in
    its source.  Null and blank texts have no parts.  Reruns give the same
    result, whatever the partitions; repeated rows are mixed as separate rows.
    Sources are numbered on the driver, and more than ``MAX_SOURCES`` of them
    are refused.
    """
    return rows_and_parts(docs, weight_cycle, id_col, text_col, source_col, block_words, seed)[1]


def words_taken(
    docs: DataFrame,
    weight_cycle: tuple[float, ...] = (1, 2, 3),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
) -> DataFrame:
    """Words in the parts that ``mix`` draws from every row: (``id_col``, size, source_size, target, taken).

    ``taken`` counts repeats and is 0 for null and blank texts.
    """
    rows, parts = rows_and_parts(docs, weight_cycle, id_col, text_col, source_col, block_words, seed)
    taken = parts.groupBy("source_no", "start").agg(F.sum(word_count("text")).alias("taken"))
    empty = F.when(F.col("size") > 0, F.col("start"))  # blank rows share their start with the next row
    result = rows.withColumn("start", empty).join(taken, ["source_no", "start"], "left")
    return result.select(
        F.col("doc").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix of all documents takes from each."""
    return words_taken(spark.read.parquet(f"{tables_dir}/documents.parquet"))
