"""Payloads hold every event once, failures leave receipts, and summaries send nothing."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from revlens.operators import export as ops
from revlens.plans import accounts, export
from revlens.sources.feeds import Feeds
from revlens.sources.store import TableStore


def _events(spark, days):
    """Made-up events: 150 on each day, the first of them twice."""
    rows = [(day * 1000 + n, "Viewed", f"u{n}", '{"n": 1}', f"2024-03-{day:02d} 10:00:00") for day in days for n in [0, *range(150)]]
    df = spark.createDataFrame(rows, "event_id long, event string, distinct_id string, properties string, ts string")
    return df.withColumn("ts", F.col("ts").cast("timestamp"))


def test_payloads_hold_every_event_once_and_earlier_days_keep_their_ids(spark):
    one = ops.batch_payloads(ops.event_records(_events(spark, [1])), "batch", rows_per_shard=120).collect()
    two = ops.batch_payloads(ops.event_records(_events(spark, [1, 2])), "batch", rows_per_shard=120).collect()
    assert {r.batch_id for r in one} < {r.batch_id for r in two}
    sent = [(e["timestamp"][:10], e["distinct_id"]) for r in two for e in json.loads(r.body)["batch"]]
    assert len(sent) == len(set(sent)) == 300
    assert all(r.record_count == len(json.loads(r.body)["batch"]) <= 100 for r in two)


def test_one_failing_payload_leaves_one_failed_receipt(spark):
    payloads = spark.createDataFrame([("a", 2, "{}"), ("b", 3, "{}"), ("c", 4, "{}")], "batch_id string, record_count int, body string")

    def transport(batch_id, body):
        if batch_id == "b":
            raise OSError("service is away " + "x" * 600)

    receipts = ops.deliver(payloads, transport, "product").collect()
    assert {r.batch_id: r.status for r in receipts} == {"a": "delivered", "b": "failed", "c": "delivered"}
    assert [r.error for r in receipts if r.error] == ["OSError: service is away " + "x" * 600]


def test_summary_of_receipts_needs_no_tables(spark):
    receipts = spark.createDataFrame(
        [("ads", 5, "delivered"), ("ads", 2, "failed"), ("product", 7, "delivered")], "layer string, record_count int, status string"
    )
    got = {tuple(r) for r in export.load_summary(spark, "/no/such/folder", receipts).collect()}
    assert got == {("ads", 7, 5, 2, 2, 1), ("product", 7, 7, 0, 1, 0)}


def test_advanced_deals_are_whole_deals(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    store = TableStore(spark, str(tmp_path))
    changes = {r.deal_id: r.new_stage for r in accounts.advance_deals(spark, tables, store).collect()}
    deals = Feeds(spark, tables).crm_deals
    written = store.read("crm_deals")
    assert written.columns == deals.columns
    assert {r.deal_id: r.deal_stage for r in written.collect()} == changes
    assert written.drop("deal_stage").exceptAll(deals.drop("deal_stage")).isEmpty()


def test_full_payloads_hold_every_event_once(spark):
    payloads = ops.fewest_payloads(ops.event_records(_events(spark, [1, 2])), "batch", buckets=7).collect()
    sent = [(e["timestamp"][:10], e["distinct_id"]) for r in payloads for e in json.loads(r.body)["batch"]]
    assert len(sent) == len(set(sent)) == 300
    assert sorted(r.record_count for r in payloads) == [50, 50, 100, 100]


def test_a_run_sends_only_what_failed_before(spark, data_dir, tmp_path):
    tables, store = os.path.join(data_dir, "sf0.001"), TableStore(spark, str(tmp_path))

    def refusing_some(batch_id, body):
        if batch_id < "4":
            raise OSError("service is away")

    def accepting(batch_id, body):
        pass

    for receiver in (refusing_some, accepting, accepting):
        rows = {(r.run, r.layer): r for r in export.resume_exports(spark, tables, store, receiver).collect()}
    for layer in export.RESUMED_LAYERS:
        one, two, three = (rows[run, layer] for run in (1, 2, 3))
        assert one.attempted == one.delivered + one.failed and two.attempted == two.delivered == one.failed > 0
        assert three.batches == three.attempted == 0
