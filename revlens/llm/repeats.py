"""Remove long byte strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes that starts at two places is repeated.  Every such
string holds the same anchor wherever it occurs: its least k-gram by hash.  So
only places around equal anchors need comparing, and equal surroundings need
comparing once.  What is left are the shards of each anchor's contexts, byte
rows aligned at the anchor.  They are merged as a positional Burrows-Wheeler
transform: column by column the interleaving of all rows is refined by one
stable sort on the next symbol, and the lengths of the common stretches of
neighbouring rows are carried along.  Neighbours that share ``LENGTH`` columns
are repeated strings; no suffix is sorted again.  An anchor with too many
contexts for one task gives way to two longer ones, each for half of the
strings around it, until all are few enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.staging import staged

LENGTH = 200
GRAM = 32
OFFSETS = LENGTH - GRAM + 1  # places of an anchor in a string
BEFORE = OFFSETS - 1
COLUMNS = BEFORE + LENGTH
PIECE = 1 << 20
FILTER_BITS = 1 << 26
ROWS_AT_ONCE = 20_000
CROWD = 1000  # contexts of one anchor that one task merges
OUTSIDE = 256


def anchors(data: bytes, ends: list[int]) -> np.ndarray:
    """Positions of the leftmost least k-gram of every ``LENGTH``-byte string in joined texts with the given ends."""
    inside = np.ones(len(data), dtype=bool)
    for end in ends:
        inside[max(0, end - LENGTH + 1) : end] = False
    found = []
    for start in range(0, max(0, len(data) - LENGTH + 1), PIECE):
        part = np.frombuffer(data, dtype=np.uint8, count=min(PIECE + LENGTH - 1, len(data) - start), offset=start)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(BYTE_WEIGHTS[part] * POWERS[: len(part)])])
        grams = (sums[GRAM:] - sums[:-GRAM]) * INVERSES[: len(part) - GRAM + 1]
        grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        # The low bits hold the position, so the least value is the leftmost least k-gram.
        ranked = grams & ~np.uint64(2 * PIECE - 1) | np.arange(len(grams), dtype=np.uint64)
        padded = np.full(-(-len(ranked) // OFFSETS) * OFFSETS, np.iinfo(np.uint64).max)
        padded[: len(ranked)] = ranked
        blocks = padded.reshape(-1, OFFSETS)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        strings = len(part) - LENGTH + 1
        least = np.minimum(behind[:strings], ahead[OFFSETS - 1 : OFFSETS - 1 + strings]) & np.uint64(2 * PIECE - 1)
        least = least[inside[start : start + strings]]
        found.append(start + least[np.flatnonzero(np.diff(least, prepend=np.uint64(2 * PIECE)))].astype(np.int64))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)


def powers(base: int) -> np.ndarray:
    out = np.full(PIECE + LENGTH, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


BASE = 0x9E3779B97F4A7C15
POWERS, INVERSES = powers(BASE), powers(pow(BASE, -1, 1 << 64))
BYTE_WEIGHTS = np.random.default_rng(5).integers(1, 1 << 63, size=256, dtype=np.uint64)


def filter_of(hashes: DataFrame) -> np.ndarray:
    """Bitmap of fixed size with a bit for each value of column ``h``; it lets through all of them and few others."""
    slot = F.pmod("h", F.lit(FILTER_BITS))
    words = hashes.select((F.floor(slot / 64)).alias("word"), F.expr(f"shiftleft(1L, int(pmod(h, {FILTER_BITS}) % 64))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes % FILTER_BITS
    return (bitmap[slot >> 6] >> (slot & 63) & 1).astype(bool)


def signed(values: list[int]) -> np.ndarray:
    return np.array(values, dtype=np.uint64).view(np.int64)


def places(text_hash: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of places (text, position)."""
    mixed = (text_hash.view(np.uint64) ^ (at.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> np.uint64(31)).view(np.int64)


@dataclass(frozen=True)
class Piece:
    """Joined texts with their anchors; of each anchor, its place and its text's hash, start and end."""

    data: bytes
    at: np.ndarray
    text_hash: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, hashes: list[int], texts: list[bytes]) -> Piece:
        data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
        at = anchors(data, ends.tolist())
        text = np.searchsorted(ends, at, side="right")
        return cls(data, at, np.array(hashes, dtype=np.int64)[text], np.concatenate([[0], ends])[text], ends[text])

    def only(self, kept: np.ndarray) -> Piece:
        return Piece(self.data, self.at[kept], self.text_hash[kept], self.start[kept], self.end[kept])

    def grams(self) -> np.ndarray:
        """Hashes of the anchors' k-grams."""
        return signed([xxhash.xxh64_intdigest(self.data[p : p + GRAM]) for p in self.at.tolist()])

    def before(self) -> np.ndarray:
        return np.minimum(self.at - self.start, BEFORE)

    def contexts(self) -> list[bytes]:
        """Bytes around the anchors, as far as their texts go."""
        low, high = self.at - self.before(), np.minimum(self.at + LENGTH, self.end)
        return [self.data[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)]

    def context_hashes(self) -> np.ndarray:
        return signed([xxhash.xxh64_intdigest(c, n) for c, n in zip(self.contexts(), self.before().tolist(), strict=True)])


def scan(texts: DataFrame, rows: Callable[[Piece], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``rows`` on all texts, joined to pieces of about ``PIECE`` bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, joined, size = [], [], 0
            for text_hash, text in zip(batch["text_hash"], batch["text"], strict=True):
                hashes.append(text_hash)
                joined.append(text.encode())
                size += len(joined[-1])
                if size >= PIECE:
                    yield rows(Piece.of(hashes, joined))
                    hashes, joined, size = [], [], 0
            if joined:
                yield rows(Piece.of(hashes, joined))

    return texts.select("text_hash", "text").mapInPandas(run, schema)


def repeated_strings(rows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each aligned row and window start, whether another row of its group has the same ``LENGTH`` symbols there.

    ``groups`` is sorted.  ``order`` interleaves the rows, sorted within each
    group by their symbols read backwards from the present column; ``since``
    is the column from which a row equals the one before it.
    """
    count, columns = rows.shape
    order, since = np.arange(count), np.zeros(count + 1, dtype=np.int64)
    since[0] = 1
    since[1:count][groups[1:] != groups[:-1]] = 1
    found = np.zeros((count, columns - LENGTH + 1), dtype=bool)
    numbered = np.cumsum(np.concatenate([[0], groups[1:] != groups[:-1]])) * (OUTSIDE + 1) if count else groups
    for column in range(columns):
        keys = numbered[order] + rows[order, column]
        place = np.argsort(keys, kind="stable")
        keys, order = keys[place], order[place]
        same = np.zeros(count, dtype=bool)
        same[1:] = (keys[1:] == keys[:-1]) & (rows[order[1:], column] != OUTSIDE)
        later = np.flatnonzero(same)
        # Rows that stay neighbours share what all rows once between them shared.
        spans = np.stack([place[later - 1] + 1, place[later] + 1], axis=1).ravel()
        common = np.maximum.reduceat(since, spans)[::2] if len(spans) else since[:0]
        since = np.full(count + 1, column + 1)
        since[later] = common
        if column >= LENGTH - 1:
            twin = np.flatnonzero(since[:count] <= column + 1 - LENGTH)
            found[order[twin], column + 1 - LENGTH] = True
            found[order[twin - 1], column + 1 - LENGTH] = True
    return found


def merge_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated stretches (from, to), relative to the anchor, of contexts sorted by what they share."""

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        symbols = np.full((len(rows), COLUMNS), OUTSIDE, dtype=np.int64)
        for line, before, data in zip(symbols, rows["before"], rows["data"], strict=True):
            line[BEFORE - before : BEFORE - before + len(data)] = np.frombuffer(data, dtype=np.uint8)
        starts = repeated_strings(symbols, rows["shared"].to_numpy())
        edges = np.zeros((len(rows), COLUMNS + 2), dtype=np.int64)
        edges[:, 1 : starts.shape[1] + 1] += starts
        edges[:, LENGTH + 1 : LENGTH + starts.shape[1] + 1] -= starts
        change = np.diff((np.cumsum(edges, axis=1) > 0).astype(np.int8), axis=1)
        row, first = np.nonzero(change == 1)
        last = np.nonzero(change == -1)[1]
        return pd.DataFrame(
            {"anchor": rows["anchor"].to_numpy()[row], "context": rows["context"].to_numpy()[row], "from": first - BEFORE, "to": last - BEFORE}
        )

    waiting = pd.DataFrame()
    for batch in batches:
        waiting = pd.concat([waiting, batch]) if len(waiting) else batch
        if len(waiting) >= ROWS_AT_ONCE:
            last = waiting["shared"].to_numpy() == waiting["shared"].iloc[-1]
            if not last.all():
                yield merged(waiting[~last])
                waiting = waiting[last]
    if len(waiting):
        yield merged(waiting)


def longer_anchors(rows: DataFrame) -> DataFrame:
    """Two rows for each context: one for the strings that start further before its anchor, one for the others.

    ``least`` and ``most`` bound how far before the anchor a string may start.
    All strings in those bounds hold the same bytes around the anchor, hashed
    as ``shared``, and lie in the same surroundings, to which ``data`` is cut
    and which ``around`` hashes.  Contexts without such a string are dropped.
    """
    middle = F.floor((F.col("least") + F.col("most")) / 2).cast("int")
    halves = F.array(F.struct(F.col("least").alias("a"), middle.alias("b")), F.struct((middle + 1).alias("a"), F.col("most").alias("b")))
    rows = rows.withColumn("half", F.explode(halves)).withColumns({"least": F.col("half.a"), "most": F.col("half.b")})
    after = F.octet_length("data") - F.col("before")
    rows = rows.withColumns({"left": F.least("most", "before"), "right": F.least(F.lit(LENGTH) - F.col("least"), after)})
    rows = rows.where(F.col("left") + F.col("right") >= LENGTH)
    core = F.col("data").substr(F.col("before") - F.col("least") + 1, F.lit(LENGTH) - F.col("most") + F.col("least"))
    data = F.col("data").substr(F.col("before") - F.col("left") + 1, F.col("left") + F.col("right"))
    rows = rows.select("anchor", "context", "least", "most", F.xxhash64("least", "most", core).alias("shared"), F.col("left").alias("before"), data.alias("data"))
    return rows.withColumn("around", F.xxhash64("before", "data"))


def repeated_stretches(rows: DataFrame) -> DataFrame:
    """Stretches (anchor, context, from, to) of distinct contexts (anchor, context, before, data) that repeat in another one."""
    rows = rows.select("*", F.lit(0).alias("least"), F.lit(BEFORE).alias("most"), F.col("anchor").alias("shared"))
    found = []
    while True:
        sizes = rows.groupBy("shared").agg(F.count("*").alias("contexts"))
        few = rows.join(sizes.where(f"contexts BETWEEN 2 AND {CROWD}"), "shared", "left_semi").select("shared", "anchor", "context", "before", "data")
        found.append(few.repartition("shared").sortWithinPartitions("shared").mapInPandas(merge_contexts, "anchor long, context long, `from` int, `to` int"))
        many = rows.join(sizes.where(F.col("contexts") > CROWD), "shared", "left_semi")
        halves = staged(longer_anchors(many), "repeat-halves")
        if halves.isEmpty():
            return reduce(DataFrame.unionByName, found)
        # Equal surroundings repeat as a whole; one of them stays to be compared with the others.
        alike = halves.groupBy("shared", "around").agg(F.count("*").alias("times"), F.min("context").alias("context"))
        alike = staged(alike, "repeat-alike")
        whole = halves.join(alike.where("times > 1").select("shared", "around"), ["shared", "around"], "left_semi")
        found.append(whole.select("anchor", "context", (-F.col("before")).alias("from"), (F.octet_length("data") - F.col("before")).alias("to")))
        # Most surroundings share their longer anchor with no others, and are done.
        mixed = alike.groupBy("shared").agg(F.count("*").alias("kinds"), F.min("times").alias("times")).where("kinds > 1 AND times = 1")
        left = alike.join(mixed, "shared", "left_semi").select("shared", "context")
        rows = staged(halves.join(left, ["shared", "context"], "left_semi").drop("around"), "repeat-crowded")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Repeated stretches (text_hash, size, spans) of the texts that have any; spans may overlap."""
    grams = scan(texts, lambda piece: pd.DataFrame({"h": piece.grams()}), "h long")
    spark = texts.sparkSession
    common = spark.sparkContext.broadcast(filter_of(grams.groupBy("h").count().where("count > 1").select("h")))

    def live(piece: Piece) -> pd.DataFrame:
        anchor = piece.grams()
        kept = passes(common.value, anchor)
        piece = piece.only(kept)
        return pd.DataFrame(
            {
                "text_hash": piece.text_hash,
                "size": piece.end - piece.start,
                "at": piece.at - piece.start,
                "anchor": anchor[kept],
                "context": piece.context_hashes(),
            }
        )

    found = staged(scan(texts, live, "text_hash long, size long, at long, anchor long, context long"), "repeat-anchors")
    contexts = found.groupBy("anchor", "context").agg(F.count("*").alias("times"), F.min(F.struct("text_hash", "at")).alias("place"))
    contexts = staged(contexts, "repeat-contexts")
    mixed = contexts.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("times").alias("least")).where("kinds > 1 AND least = 1")

    @F.pandas_udf("long")
    def place_hash(text_hash: pd.Series, at: pd.Series) -> pd.Series:
        return pd.Series(places(text_hash.to_numpy(), at.to_numpy()))

    chosen = contexts.join(mixed, "anchor", "left_semi").select(place_hash("place.text_hash", "place.at").alias("h"))
    wanted = spark.sparkContext.broadcast(filter_of(chosen))

    def surroundings(piece: Piece) -> pd.DataFrame:
        piece = piece.only(passes(wanted.value, places(piece.text_hash, piece.at - piece.start)))
        return pd.DataFrame(
            {"anchor": piece.grams(), "context": piece.context_hashes(), "before": piece.before(), "data": piece.contexts()}
        )

    rows = scan(texts, surroundings, "anchor long, context long, before int, data binary")
    rows = staged(rows.dropDuplicates(["anchor", "context"]), "repeat-surroundings")
    whole = contexts.where("times > 1").select("anchor", "context", F.lit(-BEFORE).alias("from"), F.lit(LENGTH).alias("to"))
    stretches = staged(whole.unionByName(repeated_stretches(rows)), "repeat-stretches")
    span = F.struct(F.greatest(F.col("at") + F.col("from"), F.lit(0)).alias("start"), F.least(F.col("at") + F.col("to"), F.col("size")).alias("end"))
    return found.join(stretches, ["anchor", "context"]).groupBy("text_hash", "size").agg(F.collect_set(span).alias("spans"))


def without_spans(data: bytes, spans: list | None) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed runs, and the bytes that stay."""
    kept, runs, removed, done = [], 0, 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        if start > done or not runs:
            kept.append(data[done:start])
            runs += 1
            removed += end - start
        else:
            removed += max(0, end - done)
        done = max(done, end)
    return removed, runs, b"".join([*kept, data[done:]])


def remove_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add (n_bytes, n_removed, n_spans, kept) to ``docs``: sizes in UTF-8 bytes, and the bytes left of each text.

    Every byte inside a 200-byte string that also starts anywhere else, in the
    same text or another, is removed; all strings are judged on the texts as
    they came.  Repeated rows lose all of a text of 200 bytes or more.  Null
    texts are empty, and texts shorter than 200 bytes stay whole.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("text_hash"), text.alias("text")).where(F.octet_length("text") >= LENGTH)
    spans = staged(repeated_spans(texts), "repeat-spans").select(F.col("text_hash").alias("_hash"), F.col("size").alias("_size"), F.col("spans").alias("_spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [(len(data := t.encode()), *without_spans(data, s)) for t, s in zip(texts, spans, strict=True)]
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    same = (F.xxhash64(text) == F.col("_hash")) & (F.octet_length(text) == F.col("_size"))
    return docs.join(spans, same, "left").withColumn("_cut", cut(text, "_spans")).select(*docs.columns, "_cut.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and runs that repeated strings take from every document, and a digest of what stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = remove_repeats(docs)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
