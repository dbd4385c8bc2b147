"""Account health: errors, urgent tickets, objections, engagement and risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import jsonx
from revlens.functions.events import FEATURE_USED, with_fields
from revlens.functions.numbers import ratio
from revlens.functions.text import email_domain, event_domain, norm, norm_name
from revlens.operators.accounts import customers, speaking_accounts
from revlens.operators.timeline import asof_attach, count_before, day_islands

ERROR_ACTIONS = ("export_failed_error", "remediation_failed_error")


def _ts(value: dt.datetime | str) -> F.Column:
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def feature_actions(events: DataFrame, *columns: str) -> DataFrame:
    """'Feature Used' events with their account domain and JSON feature_action, and the other ``columns`` named."""
    return with_fields(events.where(F.col("event") == FEATURE_USED)).select("event_id", "ts", "domain", "feature_action", *columns)


def error_counts(events: DataFrame, start, end, actions=ERROR_ACTIONS) -> DataFrame:
    """Distinct error events per account domain with ts in [start, end)."""
    window = events.where((F.col("ts") >= _ts(start)) & (F.col("ts") < _ts(end)))
    errs = feature_actions(window).where(F.col("feature_action").isin(*actions) & F.col("domain").isNotNull())
    return errs.groupBy("domain").agg(F.count_distinct("event_id").alias("errors"))


def urgent_ticket_counts(tickets: DataFrame, as_of, min_priority: int = 3) -> DataFrame:
    """Distinct tickets of priority >= ``min_priority`` created before ``as_of``, per e-mail domain."""
    urgent = tickets.where((F.col("priority") >= min_priority) & (F.col("created_at") < _ts(as_of)))
    return (
        urgent.select("ticket_id", email_domain("email").alias("domain"))
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count_distinct("ticket_id").alias("tickets"))
    )


def call_objections(calls: DataFrame) -> DataFrame:
    """Distinct (company name key, objection) pairs of the recorded calls."""
    return calls.select(
        norm_name("prospect_company").alias("name_key"), F.col("objection_raised").alias("objection")
    ).distinct()


def at_risk_accounts(
    accounts: DataFrame,
    events: DataFrame,
    tickets: DataFrame,
    calls: DataFrame,
    as_of: dt.datetime | str = "2024-07-01",
    days: int = 14,
) -> DataFrame:
    """Customers with recent product errors or urgent tickets, with their call objections.

    Each fact table is aggregated to one row per domain before it meets the
    account dimension, so joins never multiply counts; a domain matches
    exactly (no suffix matching).  One row per customer and distinct objection
    of its calls, a NULL objection when it has no calls.
    """
    end = _ts(as_of)
    start = end - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days))
    cust = customers(accounts, ["company_name"]).select("domain", "company_name", "lifecycle_stage", "name_key")
    errors = error_counts(events, start, end)
    urgent = urgent_ticket_counts(tickets, as_of)
    flagged = (
        cust.join(errors, "domain", "left")
        .join(urgent, "domain", "left")
        .select(
            "domain",
            "company_name",
            "lifecycle_stage",
            "name_key",
            F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
            F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        )
        .where((F.col("errors") > 0) | (F.col("tickets") > 0))
    )
    return flagged.join(call_objections(calls), "name_key", "left").select(
        "domain", "company_name", "lifecycle_stage", "errors", "tickets", "objection"
    )


def _days(n: int) -> F.Column:
    return F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n))


def domain_events(events: DataFrame) -> DataFrame:
    """Events that belong to an account domain, with ``domain`` and their feature fields."""
    return with_fields(events).where(F.col("domain").isNotNull())


def engagement_segments(events: DataFrame, as_of="2024-07-01", ghost_days=45, stalled_days=10, new_days=1, risk_days=14) -> DataFrame:
    """ghost / stalled / new / at_risk / healthy per account domain, first matching rule wins.

    One aggregate per domain over its events; error detection parses JSON
    only for 'Feature Used' rows.
    """
    end = _ts(as_of)
    e = domain_events(events.where(F.col("ts") < end))
    recent_error = F.col("feature_action").isin(*ERROR_ACTIONS) & (F.col("ts") >= end - _days(risk_days))
    per = e.groupBy("domain").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.max(F.coalesce(recent_error, F.lit(False)).cast("int")).alias("_risk"),
    )
    silent = F.unix_micros(end) - F.unix_micros("last_seen")
    day = 86_400_000_000
    segment = (
        F.when(silent >= ghost_days * day, "ghost")
        .when(silent >= stalled_days * day, "stalled")
        .when(F.col("first_seen") >= end - _days(new_days), "new")
        .when(F.col("_risk") == 1, "at_risk")
        .otherwise("healthy")
    )
    return per.select("domain", "first_seen", "last_seen", segment.alias("segment"))


def churn_score(events: DataFrame, as_of="2024-07-01", days=14, alert_weight=1.0, failure_weight=1.0) -> DataFrame:
    """Weighted daily frequency of latency alerts and export failures in the last ``days`` days."""
    end = _ts(as_of)
    window = events.where((F.col("ts") >= end - _days(days)) & (F.col("ts") < end))
    acts = feature_actions(window).where(F.col("domain").isNotNull())
    per = acts.groupBy("domain").agg(
        F.count_distinct(F.when(F.col("feature_action") == "latency_alert", F.col("event_id"))).alias("latency_alerts"),
        F.count_distinct(F.when(F.col("feature_action") == "export_failed_error", F.col("event_id"))).alias(
            "export_failures"
        ),
    ).where((F.col("latency_alerts") > 0) | (F.col("export_failures") > 0))
    score = (F.col("latency_alerts") * alert_weight + F.col("export_failures") * failure_weight) / F.lit(float(days))
    return per.select("domain", "latency_alerts", "export_failures", score.cast("double").alias("score"))


def alert_bursts(events: DataFrame, days: int = 7, threshold: int = 5) -> DataFrame:
    """Every latency alert with more than ``threshold`` alerts of its account in (t - days, t].

    A window per account alone would put a hot account's whole alert history
    in one task.  Instead time is cut into buckets of ``days`` days; the
    trailing window of an alert in bucket b lies inside buckets b-1 and b, so
    each alert is placed in its own bucket and, as context only, in the next
    one.  The range window then runs per (account, bucket), over at most two
    buckets of rows.
    """
    alerts = (
        feature_actions(events)
        .where((F.col("feature_action") == "latency_alert") & F.col("domain").isNotNull())
        .dropDuplicates(["event_id"])
        .select("domain", "event_id", "ts", F.unix_micros("ts").alias("_us"))
    )
    span = days * 86_400_000_000
    alerts = alerts.withColumn("_b", F.floor(F.col("_us") / F.lit(span)))
    placed = alerts.withColumn("_own", F.lit(True)).unionByName(
        alerts.withColumn("_b", F.col("_b") + 1).withColumn("_own", F.lit(False))
    )
    w = Window.partitionBy("domain", "_b").orderBy("_us").rangeBetween(-span + 1, 0)
    counted = placed.withColumn("alerts_in_window", F.count(F.lit(1)).over(w))
    return counted.where(F.col("_own") & (F.col("alerts_in_window") > threshold)).select(
        "domain", "event_id", F.col("ts").alias("alert_at"), F.col("alerts_in_window").cast("bigint").alias("alerts_in_window")
    )


def error_day_streaks(events: DataFrame, min_days: int = 14) -> DataFrame:
    """Runs of at least ``min_days`` consecutive UTC days with product errors per account."""
    days = (
        feature_actions(events)
        .where(F.col("feature_action").isin(*ERROR_ACTIONS) & F.col("domain").isNotNull())
        .select("domain", F.to_date("ts").alias("day"))
        .distinct()
    )
    return day_islands(days, ["domain"], "day").where(F.col("days") >= min_days).select(
        "domain", "first_day", "last_day", F.col("days").cast("bigint").alias("days")
    )


def net_promoter_score(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """NPS per plan segment from each person's latest in-product survey answer."""
    answers = events.where(F.col("event") == "Survey Answered").select(
        "event_id", "ts", norm("distinct_id").alias("person"), jsonx.parse_object("properties").alias("_p")
    ).select(
        "event_id", "ts", "person", jsonx.int_field(F.col("_p"), "score").alias("score"),
    ).where(F.col("score").between(0, 10))
    latest = answers.groupBy("person").agg(F.max_by("score", F.struct("ts", "event_id")).alias("score"))
    plans = speaking_accounts(accounts, ["plan_name"]).select("domain", F.lower("plan_name").alias("_plan"))
    scored = latest.withColumn("domain", event_domain(F.col("person"))).join(plans, "domain", "left")
    seg = scored.select(F.coalesce("_plan", F.lit("unknown")).alias("segment"), "score")
    per = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("score") >= 9).alias("promoters"),
        F.count_if(F.col("score") <= 6).alias("detractors"),
    )
    nps = F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("responses")
    return per.select("segment", "responses", "promoters", "detractors", nps.cast("double").alias("nps"))


PRIORITY_COLUMNS = {1: "low", 2: "medium", 3: "high", 4: "urgent"}


def support_load(accounts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets per account domain by priority, unresolved and total; accounts without tickets show zeros."""
    domains = accounts.select(norm("domain").alias("domain")).where(
        F.col("domain").isNotNull() & (F.col("domain") != "")
    ).distinct()
    t = tickets.select(email_domain("email").alias("domain"), "priority", "status").where(F.col("domain").isNotNull())
    per = t.groupBy("domain").agg(
        *[F.count_if(F.col("priority") == p).alias(name) for p, name in PRIORITY_COLUMNS.items()],
        F.count_if(F.col("status").isin(2, 3)).alias("unresolved"),
        F.count(F.lit(1)).alias("total"),
    )
    cols = list(PRIORITY_COLUMNS.values()) + ["unresolved", "total"]
    return domains.join(per, "domain", "left").select(
        "domain", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def live_mrr_by_domain(accounts: DataFrame, subs: DataFrame, as_of) -> DataFrame:
    """MRR of subscriptions live at ``as_of`` summed over every account row of a domain."""
    t = _ts(as_of)
    start = F.col("started_at") + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.coalesce("trial_days", F.lit(0)))
    live = subs.where((start < t) & (F.col("canceled_at").isNull() | (F.col("canceled_at") >= t))).select("account_id", "mrr")
    ids = accounts.select("account_id", norm("domain").alias("domain")).where(
        F.col("domain").isNotNull() & (F.col("domain") != "")
    )
    return ids.join(live, "account_id").groupBy("domain").agg(F.sum("mrr").alias("mrr"))


def risk_review_queue(at_risk: DataFrame, accounts: DataFrame, subs: DataFrame, as_of="2024-07-01", k: int = 10) -> DataFrame:
    """The ``k`` at-risk accounts with the most MRR, then most errors, then domain.

    ``orderBy().limit()`` plans as a top-k (each partition keeps its best k),
    so the ranking never sorts the whole candidate set on one task.
    """
    cand = at_risk.select("domain", "errors", "tickets").dropDuplicates(["domain"])
    mrr = live_mrr_by_domain(accounts, subs, as_of)
    ranked = cand.join(mrr, "domain", "left").select(
        "domain", F.coalesce("mrr", F.lit(0)).cast("decimal(18,2)").alias("mrr"), "errors", "tickets"
    )
    top = ranked.orderBy(F.col("mrr").desc(), F.col("errors").desc(), F.col("domain").asc()).limit(k)
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("mrr").desc(), F.col("errors").desc(), F.col("domain").asc())
    return top.select(F.row_number().over(w).cast("int").alias("queue_rank"), "domain", "mrr", "errors", "tickets")


def account_health_overview(accounts, events, tickets, subs, as_of="2024-07-01") -> DataFrame:
    """One row per customer domain: MRR, engagement segment, churn score, open tickets, recent errors."""
    end = _ts(as_of)
    cust = customers(accounts, ["company_name"]).select("domain", "company_name", "lifecycle_stage")
    mrr = live_mrr_by_domain(accounts, subs, as_of)
    seg = engagement_segments(events, as_of).select("domain", "segment")
    score = churn_score(events, as_of).select("domain", F.col("score").alias("churn_score"))
    open_t = (
        tickets.where(F.col("status").isin(2, 3))
        .select("ticket_id", email_domain("email").alias("domain"))
        .groupBy("domain")
        .agg(F.count_distinct("ticket_id").alias("open_tickets"))
    )
    errs = error_counts(events, end - _days(14), end).withColumnRenamed("errors", "errors_14d")
    return (
        cust.join(mrr, "domain", "left")
        .join(seg, "domain", "left")
        .join(score, "domain", "left")
        .join(open_t, "domain", "left")
        .join(errs, "domain", "left")
        .select(
            "domain", "company_name", "lifecycle_stage",
            F.coalesce("mrr", F.lit(0)).cast("decimal(18,2)").alias("mrr"),
            "segment",
            F.coalesce("churn_score", F.lit(0.0)).alias("churn_score"),
            F.coalesce("open_tickets", F.lit(0)).cast("bigint").alias("open_tickets"),
            F.coalesce("errors_14d", F.lit(0)).cast("bigint").alias("errors_14d"),
        )
    )


def mrr_by_engagement_segment(overview: DataFrame) -> DataFrame:
    """Customers and MRR per engagement segment, with each segment's MRR share."""
    seg = overview.select(F.coalesce("segment", F.lit("no_activity")).alias("segment"), "mrr")
    per = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), F.sum("mrr").cast("decimal(18,2)").alias("mrr"))
    total = F.sum("mrr").over(Window.partitionBy(F.lit(1)))
    return per.select("segment", "customers", "mrr", ratio(F.col("mrr"), total).alias("mrr_share"))


def expansion_candidates(accounts, events, calls, as_of="2024-07-01", days=30, min_active_days=20) -> DataFrame:
    """Customers active on at least ``min_active_days`` of the last ``days`` days with a buying signal on a call."""
    end = _ts(as_of)
    cust = customers(accounts, ["company_name"]).select("domain", "company_name", "name_key")
    active = (
        domain_events(events.where((F.col("ts") >= end - _days(days)) & (F.col("ts") < end)))
        .groupBy("domain")
        .agg(F.count_distinct(F.to_date("ts")).alias("active_days"))
        .where(F.col("active_days") >= min_active_days)
    )
    signals = (
        calls.where(F.col("buying_signal").isNotNull())
        .select("call_id", norm_name("prospect_company").alias("name_key"))
        .groupBy("name_key")
        .agg(F.count_distinct("call_id").alias("signal_calls"))
    )
    return cust.join(active, "domain").join(signals, "name_key").select(
        "domain", "company_name", F.col("active_days").cast("bigint").alias("active_days"),
        F.col("signal_calls").cast("bigint").alias("signal_calls"),
    )


def churn_root_causes(lost: DataFrame, accounts: DataFrame, events: DataFrame, tickets: DataFrame, calls: DataFrame, days: int = 14) -> DataFrame:
    """Lost customers (account_id, churned_at, lost_mrr) with what went wrong before each one's own cancellation.

    ``errors`` of the last ``days`` days and urgent ``tickets`` make the cause
    'product', else an ``objection`` in the latest sales call makes it 'sales'.
    """
    own = accounts.select("account_id", norm("domain").alias("domain"), norm_name("company_name").alias("name_key"))
    marks = lost.join(own, "account_id", "left").withColumn("domain", F.when(F.col("domain") != "", F.col("domain")))
    marks = marks.withColumn("_from", F.col("churned_at") - _days(days))
    errors = feature_actions(events).where(F.col("feature_action").isin(*ERROR_ACTIONS) & F.col("domain").isNotNull()).dropDuplicates(["event_id"])
    urgent = tickets.where("priority >= 3").select("ticket_id", "created_at", email_domain("email").alias("domain"))
    urgent = urgent.where(F.col("domain").isNotNull()).dropDuplicates(["ticket_id"])
    marks = count_before(errors, marks, "domain", "ts", "churned_at", "_errors")
    marks = count_before(errors, marks, "domain", "ts", "_from", "_earlier")
    marks = count_before(urgent, marks, "domain", "created_at", "churned_at", "tickets")
    history = calls.select(norm_name("prospect_company").alias("name_key"), "call_date", "call_id", F.struct("objection_raised").alias("_call")).where("name_key IS NOT NULL")
    marks = asof_attach(marks, history, "name_key", "churned_at", "call_date", "call_id", ["_call"])
    errors, objection = F.col("_errors") - F.col("_earlier"), F.col("_call.objection_raised")
    cause = F.when((errors > 0) | (F.col("tickets") > 0), "product").when(objection.isNotNull(), "sales").otherwise("unknown")
    return marks.select("account_id", "domain", "churned_at", "lost_mrr", errors.alias("errors"), "tickets", objection.alias("objection"), cause.alias("cause"))
