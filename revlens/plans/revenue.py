"""Recurring-revenue, billing and collection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import revenue as ops
from revlens.plans import AS_OF
from revlens.sources.feeds import Feeds
from revlens.sources.store import TableStore


def mrr_by_month(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """MRR, ARR, paying accounts and growth at each completed month end."""
    return ops.mrr_by_month(Feeds(spark, tables_dir).subscriptions, as_of)


def mrr_waterfall(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Monthly MRR bridge: opening + new + reactivation + expansion - contraction - churn = closing."""
    return ops.mrr_waterfall(Feeds(spark, tables_dir).subscriptions, as_of)


def revenue_retention(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Monthly net revenue retention and revenue churn rate."""
    return ops.revenue_retention(ops.mrr_waterfall(Feeds(spark, tables_dir).subscriptions, as_of))


def cohort_retention(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Accounts and MRR still paying by first paying month and months since."""
    return ops.cohort_retention(Feeds(spark, tables_dir).subscriptions, as_of)


def unit_economics(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, gross_margin: float = 0.8) -> DataFrame:
    """Monthly CAC, LTV, LTV:CAC and payback from marketing spend and the MRR bridge."""
    f = Feeds(spark, tables_dir)
    return ops.unit_economics(f.subscriptions, f.marketing_touches, as_of, gross_margin)


def billing_schedule(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Expected invoices of every subscription until cancellation or the run date."""
    return ops.billing_schedule(Feeds(spark, tables_dir).subscriptions, as_of)


def invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice attempts, periods, failures and failure rate per subscription."""
    return ops.invoice_summary(Feeds(spark, tables_dir).billing_charges)


def invoice_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of two or more consecutive failed billing periods."""
    return ops.invoice_failure_streaks(Feeds(spark, tables_dir).billing_charges)


def payment_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed invoice attempts paired with paid retries; recovered and outstanding money."""
    return ops.payment_recovery(Feeds(spark, tables_dir).billing_charges)


def revenue_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected revenue per month, recurring by plan and one-time by service."""
    f = Feeds(spark, tables_dir)
    return ops.revenue_mix(f.billing_charges, f.subscriptions)


def reconcile_crm_billing(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Won deals without a live subscription, and live subscriptions without a won deal."""
    f = Feeds(spark, tables_dir)
    return ops.reconcile_crm_billing(f.crm_deals, f.subscriptions, as_of)


def status_at_charge_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscription charge with the account status and plan valid at its date."""
    f = Feeds(spark, tables_dir)
    return ops.status_at_charge_time(f.billing_charges, f.subscriptions, f.account_snapshots)


def usage_overage(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Required tier and overage per account from its latest asset count."""
    return ops.usage_overage(Feeds(spark, tables_dir).account_snapshots, as_of)


def reconcile_invoices(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every expected invoice against the charges made; findings other than 'ok' are written to a table."""
    f = Feeds(spark, tables_dir)
    store = TableStore.for_run(spark, "reconcile_invoices")
    audit = store.write_version("invoice_audit", ops.reconcile_invoices(f.subscriptions, f.billing_charges, as_of))
    store.write_version("invoice_findings", audit.where("finding <> 'ok'"))
    return audit


def revenue_recognition(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Monthly collected, recognised and deferred revenue, written as the monthly revenue table."""
    f = Feeds(spark, tables_dir)
    months = ops.revenue_recognition(f.billing_charges, f.subscriptions, as_of)
    return TableStore.for_run(spark, "revenue_recognition").write_version("monthly_revenue", months)
