"""The daily run loads everything and counts only what loading accepted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from revlens.functions.events import with_fields
from revlens.operators import health, product
from revlens.plans import refresh
from revlens.sources import loaders
from revlens.sources.feeds import Feeds


def test_every_feed_is_loaded_and_rejected_rows_count_nowhere(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    feeds = Feeds(spark, folder)
    rows = {r["table"]: r["rows"] for r in refresh.daily_revops_refresh(spark, folder).collect()}
    assert {*refresh.LOADED, *refresh.APPENDED, "accounts", "contacts"} <= rows.keys()
    assert rows["billing_charges"] == feeds.billing_charges.select("charge_id").distinct().count()
    assert rows["payment_recovery"] > 0 and rows["revenue_retention"] == rows["mrr_waterfall"] > 0
    rejects = loaders.load_product_events(feeds.product_events).rejects
    accepted = refresh.Accepted(feeds, {"product_events": rejects}).product_events
    assert rejects.count() > 0 and accepted.select("event_id").distinct().count() == rows["product_events"]


def test_metrics_of_stored_events_are_the_same_and_parse_nothing(spark, tmp_path):
    # Made-up events: copies, an anonymous person, a batch id, other kinds of events and properties that are no object.
    texts = [
        '{"feature_category":"scan","feature_action":"export_failed_error","load_time_ms":40}',
        '{"feature_category":"scan","feature_action":"latency_alert","load_time_ms":"slow"}',
        '{"feature_category":"report","feature_action":7}',
        "[1]",
        None,
    ]
    people = ["Ann@One.example ", "user_two_example", "anonymous"]
    rows = [
        (n // 2, people[n % 7 % 3], ("Feature Used", "Page Viewed")[n // 2 % 5 == 0], f"2024-06-{n // 2 % 28 + 1:02d} 10:00:00", texts[n // 2 % 5 - 1])
        for n in range(0, 240, 2)
    ]
    events = spark.createDataFrame(rows + rows[:9], "event_id long, distinct_id string, event string, ts string, properties string")
    events = events.withColumn("ts", F.col("ts").cast("timestamp"))
    with_fields(events).write.parquet(f"{tmp_path}/events")
    stored = spark.read.parquet(f"{tmp_path}/events")
    for metric in (product.feature_health, health.engagement_segments, health.churn_score, health.error_day_streaks):
        assert "variant_get" in plan(metric(events)) and "variant_get" not in plan(metric(stored))
        assert sorted(map(str, metric(events).collect())) == sorted(map(str, metric(stored).collect()))
    assert product.feature_health(stored).count() == 2 and health.churn_score(stored).count() > 0


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()
