"""The daily run: load every feed, conform and upsert, build history, write the metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.functions.events import with_fields
from revlens.operators import accounts as acc
from revlens.operators import health, history, product, revenue
from revlens.operators.calendar import date_dimension
from revlens.plans import AS_OF
from revlens.plans.accounts import upsert_accounts, upsert_contacts
from revlens.sources import loaders
from revlens.sources.feeds import Feeds, feed_key
from revlens.sources.store import TableStore


LOADED = {
    "product_events": loaders.load_product_events,
    "tickets": loaders.load_tickets,
    "subscriptions": loaders.load_subscriptions,
    "crm_deals": loaders.load_crm_deals,
    "ad_conversions": loaders.load_ad_conversions,
    "marketing_touches": loaders.load_marketing_touches,
    "sales_calls": loaders.load_sales_calls,
}
APPENDED = ("account_snapshots", "billing_charges")


class Accepted:
    """Feeds without the rows that loading set aside."""

    def __init__(self, feeds: Feeds, rejects: dict[str, DataFrame]):
        self._feeds = feeds
        self._rejects = rejects

    def __getattr__(self, name: str) -> DataFrame:
        rows, key = getattr(self._feeds, name), feed_key(name)
        return rows.join(self._rejects[name].select(key), key, "left_anti") if name in self._rejects else rows


def daily_revops_refresh(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Write every loaded feed, the conformed tables, the history and the metrics of one run.

    Metrics count only rows that loading accepted.  Returns one row per table
    written with its row count (counts are read back from the written tables,
    one small aggregate each).
    """
    feeds = Feeds(spark, tables_dir)
    store = TableStore.for_run(spark, "daily_revops_refresh")
    written: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        written[name] = store.write_version(name, df)
        return written[name]

    rejects = {}
    for name, load in LOADED.items():
        loaded = load(getattr(feeds, name))
        put(name, loaded.valid)
        put(f"{name}_rejects", loaded.rejects)
        # Deals with an unreadable amount are listed, but loaded all the same.
        if name != "crm_deals":
            rejects[name] = written[f"{name}_rejects"]
    for name in APPENDED:
        store.append_new(name, getattr(feeds, name), [feed_key(name)])
        written[name] = store.read(name)
    written["accounts"] = upsert_accounts(spark, tables_dir)
    written["contacts"] = upsert_contacts(spark, tables_dir)

    f = Accepted(feeds, rejects)
    # Many metrics read the events: rejected ones are left out, and properties parsed, once for all of them.
    events = store.write_version("accepted_product_events", with_fields(f.product_events.drop("received_at", "source")))
    put("conformed_accounts", acc.conform_accounts(f.accounts))
    put("dim_date", date_dimension(spark, as_of))
    put("company_history", history.scd2_history(f.account_snapshots))
    put("mrr_by_month", revenue.mrr_by_month(f.subscriptions, as_of))
    waterfall = put("mrr_waterfall", revenue.mrr_waterfall(f.subscriptions, as_of))
    put("revenue_retention", revenue.revenue_retention(waterfall))
    put("cohort_retention", revenue.cohort_retention(f.subscriptions, as_of))
    put("unit_economics", revenue.unit_economics(f.subscriptions, f.marketing_touches, as_of))
    put("invoice_summary", revenue.invoice_summary(f.billing_charges))
    put("payment_recovery", revenue.payment_recovery(f.billing_charges))
    put("revenue_mix", revenue.revenue_mix(f.billing_charges, f.subscriptions))
    put("revenue_recognition", revenue.revenue_recognition(f.billing_charges, f.subscriptions, as_of))
    put("invoice_audit", revenue.reconcile_invoices(f.subscriptions, f.billing_charges, as_of))
    put("feature_health", product.feature_health(events))
    put("engagement_segments", health.engagement_segments(events, as_of))
    put("churn_score", health.churn_score(events, as_of))
    put("net_promoter_score", health.net_promoter_score(events, f.accounts))
    put("support_load", health.support_load(f.accounts, f.tickets))
    put("at_risk_accounts", health.at_risk_accounts(f.accounts, events, f.tickets, f.sales_calls, as_of))
    lost = revenue.lost_customers(f.subscriptions, as_of)
    put("churn_root_causes", health.churn_root_causes(lost, f.accounts, events, f.tickets, f.sales_calls))
    put(
        "account_health_overview",
        health.account_health_overview(f.accounts, events, f.tickets, f.subscriptions, as_of),
    )
    return spark.createDataFrame([(name, df.count()) for name, df in written.items()], "table string, rows bigint")
