"""Marketing jobs: ad conversions, match rates, funnels and attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import marketing as ops
from revlens.sources.feeds import Feeds
from revlens.sources.store import TableStore


def hash_ad_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server-side conversion events with hashed identity fields."""
    return ops.hash_ad_conversions(Feeds(spark, tables_dir).ad_conversions)


def match_ad_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rate of ad conversions to CRM contacts per event name; unmatched ones kept aside."""
    f = Feeds(spark, tables_dir)
    matched = ops.match_conversions(f.ad_conversions, f.contacts)
    store = TableStore.for_run(spark, "match_ad_conversions")
    store.write_version("unmatched_conversions", matched.where(~F.col("matched")).drop("matched"))
    return ops.match_rates(matched)


def ad_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered ad funnel from content view to purchase."""
    return ops.ad_funnel(Feeds(spark, tables_dir).ad_conversions)


def attribute_revenue(spark: SparkSession, tables_dir: str, lookback_days: int = 30) -> DataFrame:
    """First-touch, last-touch and linear attribution of ad-reported revenue."""
    f = Feeds(spark, tables_dir)
    return ops.attribute_revenue(f.ad_conversions, f.marketing_touches, lookback_days)


def revenue_by_channel_spend(spark: SparkSession, tables_dir: str, model: str = "linear", lookback_days: int = 30) -> DataFrame:
    """Return on marketing spend per channel and month: touch cost against attributed ad revenue."""
    f = Feeds(spark, tables_dir)
    return ops.channel_return_on_spend(f.ad_conversions, f.marketing_touches, model, lookback_days)
