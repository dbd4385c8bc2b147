"""Secret scan over every stored version of every path, through a ledger of blobs.

Versions are addressed by the SHA-256 of their content, so a text that occurs
under many paths or in many versions is one blob and is scanned once.  The
ledger says which rule versions have seen which blobs; a run scans only the
missing pairs, and findings are joined back to all paths.  Everything is
DataFrame expressions.

Positions are code points.  Splitting a text at a pattern and extracting the
pattern's matches walk over the same matches, so the lengths of pieces and
matches, summed in turn, give each match's place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.store import cut_lineage

SPANS = "array<struct<start:int,rule:int,end:int>>"
PIECE = 256


@dataclass(frozen=True)
class Rule:
    """A pattern and the least length of the group that holds the secret; raise ``version`` when either changes.

    Every match contains one of the lower-case ``hints``, in some case; a text
    without any of them is not searched.
    """

    name: str
    pattern: str
    hints: tuple[str, ...] = ("",)
    group: int = 0
    least: int = 1
    version: int = 1


#: Leftmost non-overlapping matches count per rule; too short ones are dropped after matching.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hints=("password", "passwd", "secret", "token", "apikey", "api_key"),
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", hints=("akia",)),
    Rule("hex", r"[0-9a-f]{16,}"),
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of 0 and all elements up to each one, for an associative ``combine`` such as addition.

    Growing an array copies it, so the elements are combined in blocks: n of
    them cost about n to the power 4/3 copies instead of n squared.
    """

    def grown(elements: Column, start: Column) -> Column:
        """``start``, then what each element makes of it."""
        return F.aggregate(elements, F.array(start), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))

    zero = F.lit(0)

    def in_blocks(elements: Column) -> Column:
        width = F.greatest(F.ceil(F.cbrt(2 * F.size(elements))).cast("int"), F.lit(1))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(elements), F.lit(1)), width)
        return bound(F.transform(firsts, lambda first: F.slice(elements, first, width)), joined)

    def joined(blocks: Column) -> Column:
        before = grown(F.transform(blocks, lambda block: F.aggregate(block, zero, lambda a, b: combine(a, b))), zero)
        starts = F.arrays_zip(blocks.alias("block"), F.slice(before, F.lit(1), F.size(blocks)).alias("start"))
        return F.flatten(F.transform(starts, lambda s: F.slice(grown(s["block"], s["start"]), F.lit(2), F.size(s["block"]))))

    return bound(values, in_blocks)


def rule_spans(text: Column, rule: Rule, number: int) -> Column:
    """Spans (start, rule number, end) of one rule's matches in a text."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("secret"),
    )

    def placed(walked: Column) -> Column:
        ends = running(F.transform(walked, lambda m: m["gap"] + F.coalesce(m["size"], F.lit(0))), Column.__add__)
        long_enough = F.filter(F.arrays_zip(walked.alias("match"), ends.alias("end")), lambda m: m["match"]["secret"] >= rule.least)
        return F.transform(
            long_enough, lambda m: F.struct((m["end"] - m["match"]["size"]).alias("start"), F.lit(number).alias("rule"), m["end"].alias("end"))
        )

    hinted = reduce(Column.__or__, (F.lower(text).contains(h) if h else F.lit(True) for h in rule.hints))
    return F.when(hinted & text.rlike(rule.pattern), bound(matches, placed)).otherwise(F.array()).cast(SPANS)


def pairs_due(blobs: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...]) -> DataFrame:
    """Blobs with the numbers of the rules whose present version has not scanned them: (blob, due)."""
    every = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), F.lit(n).alias("number")) for n, r in enumerate(rules)))
    if ledger is None:
        return blobs.select("*", F.transform(every, lambda r: r["number"]).alias("due"))
    seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("rule", "version")).alias("seen"))
    due = F.transform(
        F.filter(every, lambda r: F.coalesce(~F.array_contains("seen", F.struct(r["rule"].alias("rule"), r["version"].alias("version"))), F.lit(True))),
        lambda r: r["number"],
    )
    return blobs.join(seen, "blob", "left").select(*blobs.columns, due.alias("due")).where(F.size("due") > 0)


def scan_blobs(
    versions: DataFrame, ledger: DataFrame | None = None, path_col: str = "path", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """New ledger rows (blob, rule, version, spans) for all blob and rule-version pairs not in ``ledger``.

    One version of each blob is read, whichever path has it; a null text is the
    empty blob.  Pairs without a finding are recorded with no spans, so that
    they are not scanned again.
    """
    texts = versions.select(F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "blob", F.sha2("text", 256)
    )
    # A null path stands in as its own value, so that its blob can be found again.
    texts = texts.withColumn("path", F.coalesce(F.hash("path"), F.lit(0)))
    first = pairs_due(texts.groupBy("blob").agg(F.min("path").alias("path")), ledger, rules)
    # Joined on blob and path, copies of one blob spread over many tasks, and only small rows are hashed.
    unseen = texts.join(first.hint("shuffle_hash"), ["blob", "path"])
    spans = [
        F.when(F.array_contains("due", n), F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), rule_spans(F.col("text"), r, n).alias("spans")))
        for n, r in enumerate(rules)
    ]
    found = unseen.select("blob", F.explode(F.filter(F.array(*spans), lambda s: s.isNotNull())).alias("s")).select("blob", "s.*")
    return found.groupBy("blob", "rule", "version").agg(F.first("spans").alias("spans"))


def scan_versions(
    versions: DataFrame, ledger: DataFrame | None = None, path_col: str = "path", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> tuple[DataFrame, DataFrame]:
    """Scan what the ledger has not seen; return the findings of all versions and the ledger's new rows.

    Findings have one row per row of ``versions``: (path, blob, spans), spans
    ordered by start and then by the rules' order.  Repeated rows keep their
    rows, null texts count as empty, and an empty table gives empty results.
    """
    fresh = cut_lineage(scan_blobs(versions, ledger, path_col, text_col, rules))
    known = fresh if ledger is None else ledger.select(fresh.columns).unionByName(fresh)
    current = reduce(Column.__or__, ((F.col("rule") == r.name) & (F.col("version") == r.version) for r in rules))
    per_blob = (
        known.where(current & (F.size("spans") > 0)).groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    )
    paths = versions.select(F.col(path_col), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("blob"))
    findings = paths.join(per_blob, "blob", "left").select(
        path_col, "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )
    return findings, fresh


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """Text with every span replaced by ``mark``; spans that touch or overlap become one.

    ``spans`` are ordered by start.  What stays is cut from pieces of the text,
    since finding a place in a text means walking there from its beginning.
    """

    def cut(pieces: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / PIECE).cast("int")
            near = F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1)
            return F.array_join(near, "").substr(start - first * PIECE + 1, end - start)

        def marked(ends: Column) -> Column:
            """Every gap before a span, then the mark; ``ends`` are the furthest ends so far, after a leading 0."""
            gaps = F.transform(spans, lambda s, n: F.struct(n.alias("n"), ends[n].alias("start"), s["start"].alias("end")))
            open_ = F.filter(gaps, lambda g: (g["n"] == 0) | (g["end"] > g["start"]))
            kept = F.transform(open_, lambda g: F.concat(between(g["start"], g["end"]), F.lit(mark)))
            return F.array_join(F.concat(kept, F.array(between(F.element_at(ends, -1), F.length(text)))), "")

        return bound(F.concat(F.array(F.lit(0)), running(F.transform(spans, lambda s: s["end"]), F.greatest)), marked)

    return F.when(F.size(spans) > 0, bound(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), cut)).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: matches per rule, their places, and a digest of the places."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    findings, _ = scan_versions(docs, path_col="doc_id")
    names = F.array(*(F.lit(r.name) for r in RULES))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", names[s["rule"]], s["start"], s["end"])), ",")

    def count(number: int) -> Column:
        # The number may not be a second parameter of the lambda: Spark would pass the element's index in it.
        return F.size(F.filter("spans", lambda s: s["rule"] == number)).cast("long")

    counts = [count(n).alias(f"n_{r.name}") for n, r in enumerate(RULES)]
    return findings.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
