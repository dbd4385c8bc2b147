"""Sales jobs: calls, transcripts, deals and lead sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import sales as ops
from revlens.sources.feeds import Feeds


def resolve_call_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal stage and resolved outcome of every sales call."""
    return ops.resolve_call_outcomes(Feeds(spark, tables_dir).sales_calls)


def call_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per outcome and overall, with distinct call types and reps."""
    return ops.call_summary(Feeds(spark, tables_dir).sales_calls)


def revenue_lost_by_objection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost or stalled deals and their value per objection."""
    f = Feeds(spark, tables_dir)
    return ops.revenue_lost_by_objection(f.sales_calls, f.crm_deals)


def transcript_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speaker turns of every call transcript."""
    return ops.transcript_turns(Feeds(spark, tables_dir).sales_calls)


def extract_call_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known objection and buying-signal phrases found in each transcript."""
    return ops.extract_call_signals(Feeds(spark, tables_dir).sales_calls)


def deal_stage_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals, value, average size and days to close per stage and overall."""
    return ops.deal_stage_metrics(Feeds(spark, tables_dir).crm_deals)


def deals_missing_buyer(spark: SparkSession, tables_dir: str, titles=ops.BUYER_TITLES) -> DataFrame:
    """Open deals whose account has no contact with a buyer title."""
    f = Feeds(spark, tables_dir)
    return ops.deals_missing_buyer(f.crm_deals, f.contacts, titles)


def email_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate of closed deals with and without an e-mail touch while open."""
    f = Feeds(spark, tables_dir)
    return ops.email_influence(f.crm_deals, f.contacts, f.marketing_touches)


def classify_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead-score band and marketing channel of every contact."""
    return ops.classify_contacts(Feeds(spark, tables_dir).contacts)


def lead_source_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, MQL share, SQLs and won deals per marketing channel."""
    f = Feeds(spark, tables_dir)
    return ops.lead_source_performance(f.contacts, f.crm_deals)


def pql_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether sales called the company of each product-qualified lead within a day."""
    f = Feeds(spark, tables_dir)
    return ops.pql_follow_up(f.product_events, f.accounts, f.sales_calls)
