"""Secret scan against Python's regular expressions.

All texts and secrets here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from revlens.llm import secret_scan

FRAGMENTS = [
    "password", "Passwd", "SECRET", "token", "api_key", "apikey", "=", ": ", " = ", '"', "'", " ", "\n", "é", "😀", ".",
    "AKIA", "AKIAMADEUPMADEUP12", "0123456789abcdef", "deadbeef", "abcdefghijkl", "Zz9/", "x" * 300,
]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = [
        (match.start(), number, match.end())
        for number, rule in enumerate(secret_scan.RULES)
        for match in re.finditer(rule.pattern, text)
        if len(match[rule.group]) >= rule.least
    ]
    return sorted(found)


def plain_redaction(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, at = [], 0
    for n, (start, _, end) in enumerate(spans):
        if n == 0 or start > at:
            out += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def check(spark, texts: list[str | None]) -> None:
    versions = spark.createDataFrame(list(enumerate(texts)), "path long, text string")
    findings, _ = secret_scan.scan_versions(versions)
    redacted = secret_scan.redact(F.col("text"), F.col("spans")).alias("redacted")
    rows = versions.join(findings, "path").select("path", "spans", redacted).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["path"]]
        want = plain_spans(text or "")
        assert [tuple(s) for s in row["spans"]] == want
        assert row["redacted"] == (text if text is None else plain_redaction(text, want))


def test_random_texts_agree_with_plain_matching(spark):
    draw = random.Random(5)
    check(spark, ["".join(draw.choices(FRAGMENTS, k=draw.randrange(60))) for _ in range(400)] + [None, "", "no secret"])


def test_a_text_with_very_many_secrets(spark):
    draw = random.Random(6)
    check(spark, [" 😀 ".join(f"{draw.getrandbits(128):032x}" for _ in range(60_000))])


def test_documents_count_their_secrets_by_kind(spark, tmp_path):
    texts = {
        1: 'token = "f0ddae3b09ae356cbefecdd3"',
        2: "0123456789abcdef",
        3: "AKIAMADEUPMADEUP12 AKIAMADEUPMADEUP34 password=short",
        4: "secret: madeupmadeup, 0123456789abcdef, fedcba9876543210 and 00112233445566778899",
        5: "no findings",
        6: None,
    }
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    counts = {doc: (r["n_assign"], r["n_access"], r["n_hex"]) for doc, r in rows.items()}
    assert counts == {1: (1, 0, 1), 2: (0, 0, 1), 3: (0, 2, 0), 4: (1, 0, 3), 5: (0, 0, 0), 6: (0, 0, 0)}
    names = [rule.name for rule in secret_scan.RULES]
    for doc, text in texts.items():
        listed = ",".join(f"{names[rule]}:{start}:{end}" for start, rule, end in plain_spans(text or ""))
        assert (rows[doc]["spans"], rows[doc]["base_sha256"]) == (listed, hashlib.sha256(listed.encode()).hexdigest())
