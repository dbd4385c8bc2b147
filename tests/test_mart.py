"""The daily mart: reruns, restated days and its sums."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from revlens.operators.identity import account_domains
from revlens.functions.text import event_domain
from revlens.plans import mart
from revlens.sources.catalog import CatalogFeeds


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reruns_and_restated_days_change_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = rows_of(mart.account_daily_mart(spark, folder))
    assert rows_of(mart.account_daily_mart(spark, folder)) == first
    assert rows_of(mart.account_daily_mart(spark, folder, since="2024-05-15")) == first


def test_events_add_up_to_their_layer(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    feeds = CatalogFeeds(spark, folder)
    events = feeds.product_events.dropDuplicates(["event_id"]).withColumn("domain", event_domain("distinct_id"))
    want = events.join(account_domains(feeds.accounts), "domain", "left_semi").count()
    assert mart.account_daily_mart(spark, folder).agg(F.sum("events")).first()[0] == want > 0
