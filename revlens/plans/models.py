"""Model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import churn
from revlens.plans import AS_OF
from revlens.sources.feeds import Feeds


def churn_prediction_model(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Probability that each currently paying account cancels within 90 days."""
    f = Feeds(spark, tables_dir)
    _, _, scored = churn.churn_model(f.accounts, f.product_events, f.tickets, f.subscriptions, as_of)
    return scored
