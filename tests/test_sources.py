"""Feed formats and table scans: exact round trips, malformed lines, pushed-down scans."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revlens.sources import feeds
from revlens.sources.schemas import FEEDS

# Lossless text exports: microsecond times, and NULL marked so an empty string stays one.
EXPORT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "nullValue": "\\N"}
CSV_WRITE = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _feeds_of(folder: str) -> list[str]:
    return [n for n in FEEDS if os.path.exists(feeds.feed_path(folder, n))]


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_text_exports_round_trip_exactly(spark, data_dir, fmt):
    src = os.path.join(data_dir, "sf0.001")
    out = _scratch()
    checked = 0
    for name in _feeds_of(src):
        if fmt == "csv" and feeds._nested(feeds.feed_schema(name)):
            continue
        raw = spark.read.schema(feeds.feed_schema(name)).parquet(feeds.feed_path(src, name))
        writer = raw.write.options(**EXPORT_OPTIONS)
        if fmt == "csv":
            writer = writer.options(**CSV_WRITE)
        writer.format(fmt).save(feeds.feed_path(out, name, fmt))
        loaded = feeds.read_layer(spark, name, feeds.feed_path(out, name, fmt), fmt, EXPORT_OPTIONS)
        expected = feeds.read_feed(spark, src, name).where(F.col(feeds.feed_key(name)).isNotNull())
        assert loaded.valid.schema == expected.schema, name
        assert loaded.valid.exceptAll(expected).count() == 0, name
        assert expected.exceptAll(loaded.valid).count() == 0, name
        assert loaded.rejects.count() == 0, name
        checked += 1
    assert checked >= 8


def test_json_lines_that_do_not_fit_are_rejected_with_a_reason(spark):
    folder = _scratch()
    path = os.path.join(folder, "marketing_touches.json")
    # Made-up touches: one good line, one cut-off line, one with a wrong type, one without its id.
    lines = [
        '{"touch_id": 1, "email": "a@x.example", "channel": "email", "touched_at": "2024-03-01T10:00:00.000001", "cost": 1.5}',
        '{"touch_id": 2, "email": "b@x.example", "chan',
        '{"touch_id": 3, "email": "c@x.example", "cost": "free"}',
        '{"email": "d@x.example", "channel": "paid_search"}',
    ]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    loaded = feeds.read_layer(spark, "marketing_touches", path, "json")
    valid = loaded.valid.collect()
    assert [r.touch_id for r in valid] == [1]
    assert valid[0].touched_at.microsecond == 1
    assert "_corrupt_record" not in loaded.valid.columns
    reasons = {r.email: r.reason for r in loaded.rejects.collect()}
    assert reasons == {None: "malformed record", "c@x.example": "malformed record", "d@x.example": "missing touch_id"}
    texts = [r._corrupt_record for r in loaded.rejects.where(F.col("reason") == "malformed record").collect()]
    assert sorted(texts) == sorted(lines[1:3])


def test_csv_quoted_fields_and_bad_numbers(spark):
    folder = _scratch()
    path = os.path.join(folder, "gateway_requests.csv")
    # Made-up requests: a body with a comma, a quote and a line break, then an id that is not a number.
    text = (
        "request_id,ts,received_at,route,body\n"
        '7,2024-03-01T10:00:00,2024-03-01T10:00:01,signup,"{""email"": ""a@x.example"",\n""name"": ""A""}"\n'
        "seven,2024-03-01T10:00:00,2024-03-01T10:00:01,track,{}\n"
    )
    with open(path, "w") as f:
        f.write(text)
    loaded = feeds.read_layer(spark, "gateway_requests", path, "csv")
    (row,) = loaded.valid.collect()
    assert row.request_id == 7 and row.body == '{"email": "a@x.example",\n"name": "A"}'
    assert [r.reason for r in loaded.rejects.collect()] == ["malformed record"]


def test_csv_refuses_nested_feeds(spark):
    with pytest.raises(ValueError, match="nested"):
        feeds.read_layer(spark, "tickets", "/nonexistent", "csv")


def test_parquet_layer_rejects_rows_without_key(spark):
    folder = _scratch()
    rows = [(1, "a@x.example"), (None, "b@x.example")]
    spark.createDataFrame(rows, "touch_id bigint, email string").write.parquet(os.path.join(folder, "t.parquet"))
    loaded = feeds.read_layer(spark, "marketing_touches", os.path.join(folder, "t.parquet"))
    assert [r.touch_id for r in loaded.valid.collect()] == [1]
    assert [(r.email, r.reason) for r in loaded.rejects.collect()] == [("b@x.example", "missing touch_id")]


def test_scan_table_pushes_projection_and_filter(spark, data_dir):
    path = feeds.feed_path(os.path.join(data_dir, "sf0.001"), "accounts")
    scan = feeds.scan_table(spark, path, ["account_id", "domain"], F.col("employee_count") > 500, fmt="parquet")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(employee_count), GreaterThan(employee_count,500)]" in plan
    assert "ReadSchema: struct<account_id:bigint,domain:string,employee_count:int>" in plan
    expected = spark.read.parquet(path).where("employee_count > 500").select("account_id", "domain")
    assert sorted(scan.collect()) == sorted(expected.collect())


def test_scan_table_reads_catalog_views(spark):
    spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, name string, n int").createOrReplaceTempView("scan_probe")
    out = feeds.scan_table(spark, "scan_probe", ["id", "name"], "n > 15")
    assert out.columns == ["id", "name"]
    assert [tuple(r) for r in out.collect()] == [(2, "b")]


def test_partitioned_jdbc_scan_needs_all_bounds(spark):
    with pytest.raises(ValueError, match="partitioned JDBC read"):
        feeds.scan_table(spark, "accounts", ["account_id"], jdbc={"url": "jdbc:none", "partition_column": "account_id"})


def test_loading_a_json_export_equals_loading_parquet(spark, data_dir):
    import glob

    from revlens.plans import loading
    from revlens.sources.store import store_root

    src = os.path.join(data_dir, "sf0.001")
    out = _scratch()
    raw = spark.read.schema(feeds.feed_schema("tickets")).parquet(feeds.feed_path(src, "tickets"))
    raw.write.options(**EXPORT_OPTIONS).json(feeds.feed_path(out, "tickets", "json"))
    # A made-up broken line added to the export as its own file.
    with open(os.path.join(feeds.feed_path(out, "tickets", "json"), "part-broken.json"), "w") as f:
        f.write('{"ticket_id": 99, "email": "x@y.example", "priority": "urgent"}\n')
    from_json = loading.load_tickets(spark, out, "json")
    from_parquet = loading.load_tickets(spark, src)
    assert from_json.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_json).count() == 0
    runs = sorted(glob.glob(f"{store_root(spark)}/revlens/load_tickets-*/tickets_unreadable"), key=os.path.getmtime)
    unreadable = spark.read.parquet(runs[-1] + "/version=1").collect()
    # Fields read before the bad value are kept beside the raw text.
    assert [(r.ticket_id, r.reason, r._corrupt_record is not None) for r in unreadable] == [(99, "malformed record", True)]
