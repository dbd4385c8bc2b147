"""Churn prediction: per-account product, support and usage features and a logistic model.

Training rows are the accounts paying at a reference date (``as_of`` minus
the horizon) with features from the 30 days before it; the label says
whether one of their live subscriptions was canceled within the horizon.
The fitted pipeline then scores the accounts paying at ``as_of`` from the
30 days before ``as_of``.  Everything is a Spark ML pipeline over
DataFrames; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import email_domain, event_domain, norm
from revlens.operators.health import ERROR_ACTIONS, feature_actions

FEATURES = ("errors", "latency_alerts", "tickets", "active_days", "events", "mrr")


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp")


def paying_at(subs: DataFrame, t) -> DataFrame:
    """Subscriptions live with MRR > 0 at instant ``t``."""
    start = F.col("started_at") + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.coalesce("trial_days", F.lit(0)))
    return subs.where(
        (start < _ts(t)) & (F.col("canceled_at").isNull() | (F.col("canceled_at") >= _ts(t))) & (F.col("mrr") > 0)
    )


def account_features(accounts: DataFrame, events: DataFrame, tickets: DataFrame, subs: DataFrame, t, days: int = 30) -> DataFrame:
    """Feature row per account paying at ``t`` from the ``days`` days before it."""
    start = _ts(t) - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days))
    end = _ts(t)
    paying = paying_at(subs, t).groupBy("account_id").agg(F.sum("mrr").cast("double").alias("mrr"))
    ids = accounts.select("account_id", norm("domain").alias("domain"))
    window = events.where((F.col("ts") >= start) & (F.col("ts") < end))
    usage = window.select(event_domain("distinct_id").alias("domain"), "ts").groupBy("domain").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(F.to_date("ts")).alias("active_days")
    )
    acts = feature_actions(window).groupBy("domain").agg(
        F.count_if(F.col("feature_action").isin(*ERROR_ACTIONS)).alias("errors"),
        F.count_if(F.col("feature_action") == "latency_alert").alias("latency_alerts"),
    )
    tix = (
        tickets.where((F.col("created_at") >= start) & (F.col("created_at") < end))
        .select(email_domain("email").alias("domain"))
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    base = paying.join(ids, "account_id", "left")
    joined = base.join(usage, "domain", "left").join(acts, "domain", "left").join(tix, "domain", "left")
    return joined.select(
        "account_id", "domain", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES]
    )


def churn_labels(subs: DataFrame, ref, horizon_days: int) -> DataFrame:
    """1.0 for accounts with a subscription live at ``ref`` canceled within the horizon, else 0.0."""
    live = paying_at(subs, ref)
    end = _ts(ref) + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(horizon_days))
    canceled = (F.col("canceled_at") >= _ts(ref)) & (F.col("canceled_at") < end)
    return live.groupBy("account_id").agg(F.max(F.coalesce(canceled, F.lit(False)).cast("double")).alias("label"))


def churn_model(accounts, events, tickets, subs, as_of: str = "2024-07-01", horizon_days: int = 90, seed: int = 7):
    """Fit the pipeline on the reference date; return (fitted model, train rows, scored current accounts)."""
    ref = (dt.date.fromisoformat(as_of) - dt.timedelta(days=horizon_days)).isoformat()
    train = account_features(accounts, events, tickets, subs, ref).join(churn_labels(subs, ref, horizon_days), "account_id")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    current = account_features(accounts, events, tickets, subs, as_of)
    scored = model.transform(current).select(
        "account_id", "domain", *FEATURES, vector_to_array("probability")[1].alias("churn_probability")
    )
    return model, train, scored
