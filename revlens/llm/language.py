"""Language identification by compression.

Each language has a dictionary of sample passages.  A text is compressed once
per language with that dictionary as preset history, and the language whose
dictionary saves the most bytes wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
PASSAGES = 128
PASSAGE_CHARS = 1024
DICTIONARY_BYTES = 32 * 1024
SEGMENT_BYTES = 2048
LEVEL = 6
MIN_MARGIN = 0.005
NOT_WORDS = re.compile(r"[\W\d_]+")


def words_only(text: str) -> bytes:
    """Lower-case text with every run of non-letters as one blank, so that layout and junk weigh nothing."""
    return NOT_WORDS.sub(" ", text.lower()).encode("utf-8")


def learn_dictionaries(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", passages: int = PASSAGES
) -> dict[str, bytes]:
    """Raw-content dictionary per language from at most ``passages`` labelled rows of each.

    Rows are drawn by the hash of their id, one per hash bucket, and each gives
    one passage of up to ``PASSAGE_CHARS`` characters from a pseudorandom place
    in its text.  Rows without text or language teach nothing.  Languages are
    taken to be few: their dictionaries are held by the driver.  They are
    ordered by their number of labelled rows, the most frequent first.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.lit("sample"), F.col(id_col)).alias("h")
    )
    rows = rows.withColumn("bucket", F.pmod("h", F.lit(passages)))
    drawn = rows.groupBy("lang", "bucket").agg(F.min("h").alias("h"), F.count("*").alias("n"))
    start = F.pmod(F.xxhash64("h"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1) + 1
    texts = rows.join(F.broadcast(drawn), ["lang", "bucket", "h"]).groupBy("lang", "bucket").agg(
        F.min(F.substring("text", start, F.lit(PASSAGE_CHARS))).alias("passage"), F.first("n").alias("n")
    )
    found: dict[str, list] = {}
    for row in sorted(texts.collect(), key=lambda r: (r["lang"], r["bucket"])):
        found.setdefault(row["lang"], []).append(row)
    frequent = sorted(found, key=lambda lang: (-sum(r["n"] for r in found[lang]), lang))
    return {lang: words_only(" ".join(r["passage"] for r in found[lang]))[-DICTIONARY_BYTES:] for lang in frequent}


class Compressors:
    """One zstandard compressor per language, each with its dictionary digested once."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.langs = list(dictionaries)
        self.compressors = []
        for lang in self.langs:
            setting = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=SEGMENT_BYTES, dict_size=DICTIONARY_BYTES, write_content_size=False, write_dict_id=False
            )
            history = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            history.precompute_compress(compression_params=setting)
            self.compressors.append(zstandard.ZstdCompressor(compression_params=setting, dict_data=history))

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """Language, score and margin of one text."""
        data = words_only(text or "")
        if not self.langs or not any(map(str.isalpha, data.decode("utf-8"))):
            return UNKNOWN, 0.0, 0.0
        # Short segments keep the dictionary the main history even in long texts.
        segments = [data[i : i + SEGMENT_BYTES] for i in range(0, len(data), SEGMENT_BYTES)]
        sizes = np.array([sum(len(c.compress(s)) for s in segments) for c in self.compressors], dtype=float)
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        margin = float(1 - sizes[best] / others.min()) if len(others) else 1.0
        return self.langs[best], float(1 / np.exp2(sizes[best] - sizes).sum()), margin


def language(text: Column | str, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """Struct (lang, score, margin, accepted) of each whole text.

    ``score`` weighs the languages by two to the power of the bytes saved;
    ``margin`` is the share of bytes saved against the second language.  A text
    is rejected if its margin is below ``min_margin``; equal sizes go to the
    language named first in ``dictionaries``.  Null texts and texts
    without a letter are ``und``, score 0, rejected.
    """

    @F.pandas_udf("lang string, score double, margin double, accepted boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = Compressors(dictionaries)
        for texts in batches:
            found = pd.DataFrame([compressors.classify(t) for t in texts], columns=["lang", "score", "margin"])
            found["accepted"] = (found["lang"] != UNKNOWN) & (found["margin"] >= min_margin)
            yield found

    return run(text)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """True for rows whose id falls into the fold kept out of learning; a null id never does."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", held_out("doc_id", 4, 2))
    found = language("text", learn_dictionaries(docs.where("NOT held_out")))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.margin", "found.accepted"
    )
