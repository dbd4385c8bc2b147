"""Feed loaders: declared schema in, (valid, rejects) out.

A loader never drops a row silently: a row that breaks a rule goes to the
rejects with a ``reason``; everything else is typed, normalised and reduced to
one row per key.  Writing the results is the job's business (``plans``).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import jsonx
from revlens.functions.numbers import amount_text
from revlens.functions.text import after_last_at, nonempty, norm, strip
from revlens.operators.accounts import latest_per_key


class Loaded(NamedTuple):
    valid: DataFrame
    rejects: DataFrame


def split_rejects(df: DataFrame, reason: Column) -> Loaded:
    """Rows where ``reason`` is NULL are valid; the others carry it as ``reason``."""
    tagged = df.withColumn("reason", reason)
    return Loaded(tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull()))


def first_failing(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first failing check (a check is a condition that must hold)."""
    out = None
    for ok, reason in checks:
        bad = ~F.coalesce(ok, F.lit(False))
        out = F.when(bad, F.lit(reason)) if out is None else out.when(bad, F.lit(reason))
    return out


# ---------------------------------------------------------------- product events
def load_product_events(events: DataFrame) -> Loaded:
    """Typed, de-duplicated product events.

    Rejected: properties that are not a JSON object, or an empty person id.
    Copies of an event id are one event; if they differ, the latest
    ``received_at`` wins, then the smallest properties text.
    """
    reason = first_failing(
        [
            (F.col("properties").isNull() | jsonx.parse_object("properties").isNotNull(), "properties is not a JSON object"),
            (strip("distinct_id") != "", "empty distinct_id"),
        ]
    )
    split = split_rejects(events, reason)
    ranked = split.valid.withColumn("_neg_received", -F.unix_micros("received_at"))
    one = (
        ranked.groupBy("event_id")
        .agg(
            F.min_by(
                F.struct("distinct_id", "event", "ts", "received_at", "properties"),
                F.struct("_neg_received", "properties"),
            ).alias("_r")
        )
        .select("event_id", "_r.*")
    )
    # Parsed once into a column of its own rather than once per field read.
    one = one.withColumn("_p", jsonx.parse_object("properties"))
    p = F.col("_p")
    valid = one.select(
        "event_id",
        "distinct_id",
        "event",
        "ts",
        "received_at",
        "properties",
        jsonx.string_field(p, "feature_category").alias("feature_category"),
        jsonx.string_field(p, "feature_action").alias("feature_action"),
        jsonx.int_field(p, "load_time_ms").alias("load_time_ms"),
    )
    return Loaded(valid, split.rejects)


# ---------------------------------------------------------------- support tickets
PRIORITY_LABELS = {1: "low", 3: "high", 4: "urgent"}
STATUS_LABELS = {2: "open", 5: "closed"}
UNRESOLVED_STATUSES = (2, 3)


def _label(mapping: dict, c: Column) -> Column:
    out = None
    for k, v in mapping.items():
        out = F.when(c == k, v) if out is None else out.when(c == k, v)
    return out


def load_tickets(tickets: DataFrame) -> Loaded:
    """Tickets with normalised requester e-mail and domain, code labels and an unresolved flag."""
    email = norm("email")
    split = split_rejects(
        tickets.withColumn("email", email),
        first_failing([(F.col("email").isNotNull() & F.col("email").contains("@"), "no usable e-mail")]),
    )
    valid = split.valid.select(
        "ticket_id",
        "email",
        after_last_at(F.col("email")).alias("email_domain"),
        "priority",
        _label(PRIORITY_LABELS, F.col("priority")).alias("priority_label"),
        "status",
        _label(STATUS_LABELS, F.col("status")).alias("status_label"),
        F.coalesce(F.col("status").isin(*UNRESOLVED_STATUSES), F.lit(False)).alias("unresolved"),
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
        "created_at",
        "updated_at",
    )
    return Loaded(valid, split.rejects)


# ---------------------------------------------------------------- subscriptions
SUBSCRIPTION_STATUSES = ("active", "trialing", "past_due", "canceled")


def load_subscriptions(subscriptions: DataFrame) -> Loaded:
    """Validated subscriptions, one per id (latest ``updated_at``), with churn dates.

    ``ends_at`` is a planned end, never a churn date; ``churned_on`` is the
    date of ``canceled_at``.
    """
    split = split_rejects(
        subscriptions,
        first_failing(
            [
                (F.col("plan_name").isNotNull(), "missing plan_name"),
                (F.col("status").isin(*SUBSCRIPTION_STATUSES), "unknown status"),
            ]
        ),
    )
    latest = latest_per_key(split.valid, ["subscription_id"], ["updated_at"])
    valid = latest.select(
        "subscription_id",
        "account_id",
        "plan_name",
        "billing_cycle",
        "status",
        F.col("mrr").alias("monthly_mrr"),
        "trial_days",
        "started_at",
        "ends_at",
        F.to_date("canceled_at").alias("churned_on"),
    )
    return Loaded(valid, split.rejects)


# ---------------------------------------------------------------- CRM deals
def load_crm_deals(deals: DataFrame) -> Loaded:
    """Deals with the amount text parsed to money and open/won/lost flags.

    Nothing is rejected; the second output lists deals whose amount could not
    be read (they are still loaded, with a NULL amount).
    """
    stage = F.col("deal_stage")
    won = F.coalesce(stage == "closedwon", F.lit(False))
    lost = F.coalesce(stage == "closedlost", F.lit(False))
    valid = deals.select(
        "deal_id",
        "account_id",
        "contact_id",
        "deal_name",
        amount_text("amount").alias("amount_value"),
        "deal_stage",
        (~won & ~lost).alias("is_open"),
        won.alias("is_won"),
        lost.alias("is_lost"),
        "created_at",
        "close_date",
    )
    unparsed = deals.where(amount_text("amount").isNull()).withColumn("reason", F.lit("unreadable amount"))
    return Loaded(valid, unparsed)


# ---------------------------------------------------------------- ad conversions
AD_EVENTS = ("ViewContent", "Lead", "CompleteRegistration", "StartTrial", "Subscribe", "Purchase")


def load_ad_conversions(conversions: DataFrame, events=AD_EVENTS) -> Loaded:
    """One row per ad conversion event id, with a timestamp and a normalised e-mail."""
    split = split_rejects(
        conversions, first_failing([(F.col("event_name").isin(*events), "unknown event_name")])
    )
    valid = split.valid.dropDuplicates(["event_id"]).select(
        "event_id",
        "event_name",
        F.timestamp_seconds("event_time").alias("event_at"),
        nonempty(norm(F.col("user_data.email"))).alias("email"),
        F.col("custom_data.value").alias("value"),
    )
    return Loaded(valid, split.rejects)


# ---------------------------------------------------------------- marketing touches
TOUCH_CHANNELS = ("paid_search", "paid_social", "email", "organic", "referral", "direct")
PAID_CHANNELS = ("paid_search", "paid_social")


def load_marketing_touches(touches: DataFrame, channels=TOUCH_CHANNELS) -> Loaded:
    """Touches with normalised e-mail and a paid flag; unknown channels rejected."""
    split = split_rejects(touches, first_failing([(F.col("channel").isin(*channels), "unknown channel")]))
    valid = split.valid.select(
        "touch_id",
        nonempty(norm("email")).alias("email"),
        "channel",
        "campaign",
        "touched_at",
        "cost",
        F.col("channel").isin(*PAID_CHANNELS).alias("is_paid"),
    )
    return Loaded(valid, split.rejects)


# ---------------------------------------------------------------- sales calls
CALL_REQUIRED_TEXT = ("call_type", "rep_name", "prospect_company")


def load_sales_calls(calls: DataFrame) -> Loaded:
    """Calls with their required columns present; the reason names the failing column."""
    checks = [(F.col(c).isNotNull() & (strip(c) != ""), f"missing {c}") for c in CALL_REQUIRED_TEXT]
    checks.append((F.col("call_date").isNotNull(), "missing call_date"))
    return split_rejects(calls, first_failing(checks))
