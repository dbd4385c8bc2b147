"""Daily activity of every account across all layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import jsonx
from revlens.functions.numbers import MONEY
from revlens.functions.text import email_domain, event_domain, norm
from revlens.operators.health import ERROR_ACTIONS
from revlens.operators.identity import account_domains, unique_names
from revlens.operators.timeline import asof_attach

COUNTS = ("events", "people", "errors", "tickets", "collected", "calls", "deals", "ad_events", "touches")


def account_days(f, since: str | None = None) -> DataFrame:
    """One row per account domain and UTC day on which any layer has a row for it.

    ``f`` gives the feeds by name.  ``since`` leaves out earlier days, whose
    rows are then not read where the layer's time is a stored column.
    Each layer is counted per domain and day before the layers meet, so no
    count is multiplied and only small rows are shuffled.
    """

    def from_day(rows: DataFrame, time: str | Column) -> DataFrame:
        time = F.col(time) if isinstance(time, str) else time
        rows = rows if since is None else rows.where(time >= F.lit(since).cast("timestamp"))
        return rows.withColumn("day", F.to_date(time))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("domain", "day").agg(F.count("*").alias(name))

    used = F.col("event") == "Feature Used"
    action = jsonx.string_field(F.col("_p"), "feature_action")
    events = from_day(f.product_events, "ts").withColumn("_p", F.when(used, jsonx.parse_object("properties")))
    events = events.select(
        event_domain("distinct_id").alias("domain"), "day", norm("distinct_id").alias("person"), "event_id",
        F.coalesce(used & action.isin(*ERROR_ACTIONS), F.lit(False)).alias("error"),
    ).where(F.col("domain").isNotNull())
    # Repeated events fall together before people are counted; neither step gathers a day or a person in one task.
    people = events.distinct().groupBy("domain", "day", "person").agg(F.count("*").alias("n"), F.count_if("error").alias("n_errors"))
    product = people.groupBy("domain", "day").agg(F.sum("n").alias("events"), F.count("*").alias("people"), F.sum("n_errors").alias("errors"))

    id_domain = f.accounts.select("account_id", norm("domain").alias("domain")).where("domain <> ''")
    paying = f.subscriptions.select("subscription_id", "account_id").join(id_domain, "account_id").select("subscription_id", "domain")
    charges = from_day(f.billing_charges, F.col("charge_date").cast("timestamp")).select("charge_id", "subscription_id", "day", "status", "amount")
    collected = F.coalesce(F.sum(F.when(F.col("status") == "paid", F.col("amount"))), F.lit(0)).alias("collected")
    billing = charges.dropDuplicates(["charge_id"]).join(paying, "subscription_id").groupBy("domain", "day").agg(collected)

    names = unique_names(f.accounts, form=norm)
    calls = from_day(f.sales_calls, "call_date").select(norm("prospect_company").alias("name_key"), "day").join(names, "name_key")
    conversions = from_day(f.ad_conversions, F.timestamp_seconds("event_time")).select("event_id", "day", email_domain("user_data.email").alias("domain"))
    layers = [
        product,
        billing,
        counted(from_day(f.tickets, "created_at").select(email_domain("email").alias("domain"), "day"), "tickets"),
        counted(calls, "calls"),
        counted(from_day(f.crm_deals, "created_at").join(id_domain, "account_id"), "deals"),
        counted(conversions.dropDuplicates(["event_id"]), "ad_events"),
        counted(from_day(f.marketing_touches, "touched_at").select(email_domain("email").alias("domain"), "day"), "touches"),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layers).join(account_domains(f.accounts), "domain", "left_semi")
    days = together.groupBy("domain", "day").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(MONEY if c == "collected" else "bigint").alias(c) for c in COUNTS))

    snapshots = f.account_snapshots.join(id_domain, "account_id").select("domain", "captured_at", "snapshot_id", "status", "plan_type")
    days = days.withColumn("_end", F.date_add("day", 1).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND"))
    dated = asof_attach(days, snapshots, "domain", "_end", "captured_at", "snapshot_id", ["status", "plan_type"])
    return dated.select("domain", "day", *COUNTS, "status", "plan_type")
