"""The nightly warehouse run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.mart import COUNTS, account_days
from revlens.sources.catalog import CatalogFeeds, overwrite_partitions


def account_daily_mart(spark: SparkSession, tables_dir: str, since: str | None = None) -> DataFrame:
    """Daily activity per account with the plan and status valid that day, kept as a catalog table by day.

    ``since`` restates only the days from that date on.
    """
    feeds = CatalogFeeds(spark, tables_dir)
    mart = overwrite_partitions(account_days(feeds, since), f"{feeds.database}.account_daily", "day")
    return mart.select("domain", "day", *COUNTS, "status", "plan_type")
