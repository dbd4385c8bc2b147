"""Hand-computed results at the edges of the rules; all rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revlens.operators import revenue, sales
from revlens.sources.feeds import Feeds
from revlens.sources.store import TableStore


def test_company_may_hold_brackets(spark):
    calls = spark.createDataFrame([(1, "Al", "Bo (Acme (UK)): yes\nAl: fine\n(aside)")], "call_id long, rep_name string, transcript string")
    rows = [(r["speaker"], r["company"], r["is_rep"]) for r in sales.transcript_turns(calls).orderBy("turn").collect()]
    assert rows == [("Bo", "Acme (UK)", False), ("Al", None, True), (None, None, False)]


def test_touch_at_the_last_moment_counts(spark):
    day = dt.datetime(2024, 1, 1)
    deals = spark.createDataFrame(
        [(1, 1, "closedwon", day, dt.date(2024, 1, 5))], "deal_id long, contact_id long, deal_stage string, created_at timestamp_ntz, close_date date"
    )
    people = spark.createDataFrame([(1, "a@x.test")], "contact_id long, email string")
    for moment, touched in ((dt.datetime(2024, 1, 6), True), (dt.datetime(2024, 1, 6, 0, 0, 1), False)):
        touches = spark.createDataFrame([("a@x.test", "email", moment)], "email string, channel string, touched_at timestamp_ntz")
        assert [r["has_email_touch"] for r in sales.email_influence(deals, people, touches).collect()] == [touched]


def test_write_after_a_broken_one_succeeds(spark, tmp_path):
    store = TableStore(spark, f"file://{tmp_path}")
    store.write_version("t", spark.range(1))
    (tmp_path / "t" / "version=2").mkdir()
    assert store.write_version("t", spark.range(3)).count() == 3
    assert store.read("t").count() == 3


def test_unknown_price_stays_unknown(spark, data_dir):
    subs = Feeds(spark, f"{data_dir}/sf0.001").subscriptions.withColumn("mrr", F.lit(None).cast("decimal(18,2)"))
    schedule = revenue.billing_schedule(subs, "2024-07-01")
    assert schedule.count() > 0 and schedule.where("amount IS NOT NULL").count() == 0
