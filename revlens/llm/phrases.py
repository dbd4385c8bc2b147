"""Benchmark passages in training texts, through a positional inverted index.

The index holds every place (posting) of every benchmark word in the texts.
A passage is found from its rarest words: their lists of places, moved back by
the words' places in the passage, must agree on where the passage begins.
Only there are the other words looked up.  Everything is DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.staging import staged

#: Runs of digits, Latin letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A passage of so many words in a row counts as a match; shorter texts match whole.
WINDOW = 10
#: A near match has this many rare words of one item, out of step by at most ``SLACK`` words.
NEAR_WORDS, SLACK = 2, 5


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def folded(word: Column) -> Column:
    """Word with A-Z in lower case, other letters as they are."""
    return F.when(word == F.lower(word), word).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def item_words(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Words of the passages to look for: (item, item_id, length, place, word); ``item`` tells rows of equal id apart."""
    numbered = items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("item_id"), words(F.col(text_col)).alias("words"))
    placed = numbered.select("item", "item_id", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
    return staged(placed.withColumn("word", folded(F.col("word"))), "item_words")


def build_index(docs: DataFrame, vocabulary: DataFrame, doc_col: str, text_col: str) -> DataFrame:
    """Postings (doc, place, term) of the words in ``vocabulary`` (word, term), stored.

    ``doc`` numbers the rows of ``docs``.  Each also has a row for its first
    place, or for no place if it has no words, with its ``doc_id`` and ``n_words``.
    """
    listed = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(doc_col).alias("doc_id"), words(F.col(text_col)).alias("words"))
    placed = listed.select("doc", "doc_id", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("place", "word"))
    found = placed.withColumn("word", folded(F.col("word"))).join(vocabulary, "word", "left")
    opening = F.coalesce(F.col("place") == 0, F.lit(True))
    found = found.where(F.col("term").isNotNull() | opening)
    return staged(found.select("doc", "place", "term", F.when(opening, F.struct("doc_id", "n_words")).alias("opens")), "postings")


def rarest_words(items: DataFrame, postings: DataFrame) -> DataFrame:
    """The two rarest words of every window: (item, start, width, anchors), anchors holding (place, term).

    A window with a word that no text has is left out.
    """
    counts = postings.where("term IS NOT NULL").groupBy("term").agg(F.count("*").alias("n"))
    last_start = F.greatest(F.col("length") - WINDOW, F.lit(0))
    starts = F.sequence(F.greatest(F.col("place") - (WINDOW - 1), F.lit(0)), F.least("place", last_start))
    windows = items.join(counts, "term").withColumn("start", F.explode(starts))
    width = F.least("length", F.lit(WINDOW))
    ranked = windows.groupBy("item", "start", width.alias("width")).agg(F.array_sort(F.collect_list(F.struct("n", "place", "term"))).alias("ranked"))
    anchors = F.transform(F.slice("ranked", 1, 2), lambda a: F.struct(a["place"].alias("place"), a["term"].alias("term")))
    return ranked.where(F.size("ranked") == F.col("width")).select("item", "start", "width", anchors.alias("anchors"))


def passages(items: DataFrame, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact matches (doc, item, first, last) and near matches (doc, item).

    ``first`` and ``last`` are places of a run of at least ``WINDOW`` words
    that text and item share, or of the whole item if it is shorter.
    """
    windows = staged(rarest_words(items, postings), "windows")
    anchors = windows.select("item", F.inline("anchors")).distinct()
    aligned = postings.select("doc", F.col("place").alias("at"), "term").join(anchors, "term")
    aligned = staged(aligned.select("doc", "item", (F.col("at") - F.col("place")).alias("begin"), "place"), "aligned")

    # Both rare words of a window must agree on where the item begins.
    pairs = windows.select("item", F.array_distinct(F.transform("anchors", lambda a: a["place"])).alias("pair")).distinct()
    pairs = pairs.groupBy("item").agg(F.collect_list("pair").alias("pairs"))
    agreed = aligned.groupBy("doc", "item", "begin").agg(F.collect_set("place").alias("places")).join(pairs, "item")
    agreed = agreed.where(F.exists("pairs", lambda pair: F.size(F.array_except(pair, "places")) == 0)).select("doc", "item", "begin")
    agreed = staged(agreed, "agreed")

    due = agreed.join(items.select("item", "length", F.col("place").alias("item_place"), "term"), "item")
    due = due.withColumn("place", F.col("begin") + F.col("item_place"))
    shared = postings.join(agreed.select("doc").distinct(), "doc", "left_semi").select("doc", "place", "term").join(due, ["doc", "place", "term"])
    along = Window.partitionBy("doc", "item", "begin").orderBy("place")
    runs = shared.withColumn("run", F.col("place") - F.row_number().over(along)).groupBy("doc", "item", "begin", "length", "run")
    runs = runs.agg(F.min("place").alias("first"), F.max("place").alias("last"))
    exact = runs.where(F.col("last") - F.col("first") + 1 >= F.least("length", F.lit(WINDOW))).select("doc", "item", "first", "last")

    close = Window.partitionBy("doc", "item").orderBy("begin").rangeBetween(0, SLACK)
    near = aligned.withColumn("close", F.size(F.collect_set("place").over(close))).where(F.col("close") >= NEAR_WORDS)
    return exact, near.select("doc", "item").distinct()


def contamination(
    docs: DataFrame, benchmark: DataFrame, doc_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """What each text shares with the benchmark: one row per row of ``docs``.

    ``n_hit`` of its ``n_words`` stand in a passage of ten words (or in the
    whole text of a shorter item) that a benchmark item has too.  ``items`` are
    the ids of such items, sorted as strings; ``n_near`` more items have rare
    words close together there.  Texts that are null or have no words match
    nothing, nor do such items.  Items of equal id count once, and matches of
    an item without id count in ``n_hit`` only.  An empty table of documents gives an empty
    result, an empty benchmark one without matches; other columns are ignored.
    """
    items = item_words(benchmark, item_col, item_text_col)
    vocabulary = staged(items.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "vocabulary")
    items = staged(items.join(vocabulary, "word").drop("word"), "items")
    postings = build_index(docs, vocabulary, doc_col, text_col)
    exact, near = passages(items, postings)
    exact = staged(exact, "exact")
    hits = exact.select("doc", F.explode(F.sequence("first", "last")).alias("place")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    names = items.select("item", "item_id").distinct()
    found = exact.select("doc", "item", F.lit(True).alias("exact")).distinct().unionByName(near.withColumn("exact", F.lit(False)))
    found = found.join(names, "item").where("item_id IS NOT NULL").groupBy("doc", "item_id").agg(F.max("exact").alias("exact"))
    listed = found.groupBy("doc").agg(
        F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("items"), F.count_if(~F.col("exact")).alias("n_near")
    )
    rows = postings.where("opens IS NOT NULL").select("doc", "opens.*")
    return rows.join(hits, "doc", "left").join(listed, "doc", "left").select(
        F.col("doc_id").alias(doc_col),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and a digest of the items they come from."""
    found = contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )
