"""Account-health jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import health as ops
from revlens.operators import revenue
from revlens.plans import AS_OF
from revlens.sources.feeds import Feeds
from revlens.sources.store import TableStore


def at_risk_accounts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = 14) -> DataFrame:
    """Customers with product errors in the last ``days`` days or urgent tickets, with call objections."""
    f = Feeds(spark, tables_dir)
    return ops.at_risk_accounts(f.accounts, f.product_events, f.tickets, f.sales_calls, as_of, days)


def engagement_segments(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """ghost, stalled, new, at_risk or healthy per account domain."""
    return ops.engagement_segments(Feeds(spark, tables_dir).product_events, as_of)


def churn_score(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Daily frequency of latency alerts and export failures over the last 14 days."""
    return ops.churn_score(Feeds(spark, tables_dir).product_events, as_of)


def alert_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with more than five alerts of the account in the trailing seven days."""
    return ops.alert_bursts(Feeds(spark, tables_dir).product_events)


def error_day_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of at least 14 consecutive days with product errors."""
    return ops.error_day_streaks(Feeds(spark, tables_dir).product_events)


def net_promoter_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net promoter score per plan segment."""
    f = Feeds(spark, tables_dir)
    return ops.net_promoter_score(f.product_events, f.accounts)


def support_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per account by priority with the unresolved count."""
    f = Feeds(spark, tables_dir)
    return ops.support_load(f.accounts, f.tickets)


def risk_review_queue(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, k: int = 10) -> DataFrame:
    """The ten at-risk accounts with the most recurring revenue."""
    f = Feeds(spark, tables_dir)
    at_risk = ops.at_risk_accounts(f.accounts, f.product_events, f.tickets, f.sales_calls, as_of)
    return ops.risk_review_queue(at_risk, f.accounts, f.subscriptions, as_of, k)


def _overview(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return ops.account_health_overview(f.accounts, f.product_events, f.tickets, f.subscriptions, as_of)


def account_health_overview(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customer health overview, written as a table."""
    store = TableStore.for_run(spark, "account_health_overview")
    return store.write_version("account_health_overview", _overview(spark, tables_dir, as_of))


def mrr_by_engagement_segment(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recurring revenue and customers per engagement segment."""
    return ops.mrr_by_engagement_segment(_overview(spark, tables_dir, as_of))


def expansion_candidates(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Heavy-usage customers with a buying signal on a sales call."""
    f = Feeds(spark, tables_dir)
    return ops.expansion_candidates(f.accounts, f.product_events, f.sales_calls, as_of)


def churn_root_causes(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Why each lost customer left: product errors and tickets before the cancellation, or a sales objection."""
    f = Feeds(spark, tables_dir)
    return ops.churn_root_causes(revenue.lost_customers(f.subscriptions, as_of), f.accounts, f.product_events, f.tickets, f.sales_calls)
