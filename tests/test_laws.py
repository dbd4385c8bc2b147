"""Laws the jobs promise: idempotent merges, streams equal batch, conserved totals."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from revlens.functions.text import norm
from revlens.operators import identity, marketing, sales
from revlens.operators.merge import upsert_by_key
from revlens.plans import accounts as account_jobs
from revlens.plans import gateway as gateway_jobs
from revlens.plans import product as product_jobs
from revlens.sources.feeds import Feeds
from tests.compare import canon_rows


def _sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_upsert_again_changes_nothing(spark, data_dir):
    once = account_jobs.upsert_accounts(spark, _sf(data_dir))
    feed = Feeds(spark, _sf(data_dir)).accounts
    batch = feed.select(norm("domain").alias("domain"), *account_jobs.ACCOUNT_COLUMNS).where(
        F.col("updated_at") >= F.lit("2024-01-01").cast("timestamp")
    )
    again = upsert_by_key(once, batch.where(F.col("domain").isNotNull() & (F.col("domain") != "")), "domain", ["updated_at", "account_id"], ["account_id", "created_at"])
    assert canon_rows(once.collect()) == canon_rows(again.select(*once.columns).collect())
    assert once.count() == once.select("domain").distinct().count()


def test_attribution_conserves_revenue(spark, data_dir):
    f = Feeds(spark, _sf(data_dir))
    credit = marketing.attribute_revenue(f.ad_conversions, f.marketing_touches)
    conv = f.ad_conversions.where(F.col("event_name").isin("Subscribe", "Purchase")).dropDuplicates(["event_id"])
    total = conv.where(F.col("custom_data.value") != 0).agg(F.sum(F.col("custom_data.value").cast("double"))).first()[0] or 0.0
    per_model = {r.model: r.revenue for r in credit.groupBy("model").agg(F.sum("revenue").alias("revenue")).collect()}
    assert set(per_model) == {"first", "last", "linear"}
    for value in per_model.values():
        assert abs(value - total) < 1e-6 * max(1.0, total)


def test_attribution_matches_pairwise_reference(spark):
    # Made-up people, channels and conversions for the test.
    day = dt.timedelta(days=1)
    t0 = dt.datetime(2024, 3, 1)
    touches = [(1, "a@x.example", "email", t0 - 40 * day), (2, "a@x.example", "paid_search", t0 - 10 * day),
               (3, "a@x.example", "email", t0 - 2 * day), (4, "b@x.example", "organic", t0 - 30 * day),
               (5, "A@X.example ", "referral", t0)]
    conv = [("c1", "Purchase", int(t0.replace(tzinfo=dt.timezone.utc).timestamp()), ("a@x.example", None, None, None), Decimal("90")),
            ("c2", "Subscribe", int(t0.replace(tzinfo=dt.timezone.utc).timestamp()), ("b@x.example", None, None, None), Decimal("10")),
            ("c3", "Purchase", int(t0.replace(tzinfo=dt.timezone.utc).timestamp()), ("z@x.example", None, None, None), Decimal("5"))]
    tdf = spark.createDataFrame(touches, "touch_id long, email string, channel string, touched_at timestamp").withColumn(
        "campaign", F.lit(None).cast("string")).withColumn("cost", F.lit(None).cast("decimal(18,2)"))
    cdf = spark.createDataFrame(
        [(i, n, t, "web", "u", u, (None, None, v, "USD", None, None)) for i, n, t, u, v in conv],
        "event_id string, event_name string, event_time bigint, action_source string, event_source_url string, "
        "user_data struct<email: string, first_name: string, last_name: string, phone: string>, "
        "custom_data struct<content_name: string, content_category: string, value: decimal(18,2), currency: string, company: string, job_title: string>",
    )
    got = {(r.model, r.channel): round(r.revenue, 6) for r in marketing.attribute_revenue(cdf, tdf).collect()}
    # c1 sees touches 2, 3 and 5 (40 days is outside); c2 sees touch 4 (exactly 30 days); c3 none.
    assert got[("first", "paid_search")] == 90 and got[("last", "referral")] == 90
    assert got[("linear", "paid_search")] == 30 and got[("linear", "email")] == 30 and got[("linear", "referral")] == 30
    assert got[("first", "organic")] == 10 and got[("first", "unattributed")] == 5


def test_funnel_never_rises(spark, data_dir):
    rows = product_jobs.product_funnel(spark, _sf(data_dir)).orderBy("step").collect()
    people = [r.people for r in rows]
    assert people == sorted(people, reverse=True) and rows[0].rate_from_first == 1.0


def test_clusters_match_union_find(spark):
    # Made-up accounts and contacts for the test.
    acc = [(1, "a.example"), (2, " A.example"), (3, "b.example"), (4, "c.example"), (5, None), (6, "d.example")]
    con = [(10, 3, "p@q.example"), (11, 4, "P@q.example "), (12, 6, "solo@q.example"), (13, 99, "p@q.example")]
    adf = spark.createDataFrame(acc, "account_id long, domain string")
    cdf = spark.createDataFrame(con, "contact_id long, account_id long, email string")
    got = {r.account_id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(adf, cdf).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 2), 4: (3, 2), 5: (5, 1), 6: (6, 1)}


def test_load_jobs_rerun(spark, data_dir):
    one = gateway_jobs.normalize_signup_leads(spark, _sf(data_dir))
    two = gateway_jobs.normalize_signup_leads(spark, _sf(data_dir))
    assert canon_rows(one.collect()) == canon_rows(two.collect())


def test_call_signals_equal_a_search_of_every_phrase(spark, data_dir):
    calls = Feeds(spark, os.path.join(data_dir, "sf0.01")).sales_calls
    odd = spark.createDataFrame(
        [
            (9_000_001, "Rep: we need GCP coverage\\nProspect (Acme): ok"),
            (9_000_002, "ab"),
            (9_000_003, None),
            (9_000_004, "Ünïcode tëxt with soc 2 and Q"),
        ],
        "call_id long, transcript string",
    )
    phrases = sales.call_phrases(calls).unionByName(
        spark.createDataFrame([("objection", "q"), ("objection", "GCP"), ("buying_signal", "ab"), ("buying_signal", "")], "kind string, phrase string")
    ).distinct()
    both = calls.select("call_id", "transcript").unionByName(odd)
    got = {tuple(r) for r in sales.extract_call_signals(both, phrases).collect()}
    known = [(r.kind, r.phrase) for r in phrases.collect() if r.phrase]
    texts = [(r.call_id, r.transcript.lower()) for r in both.collect() if r.transcript is not None]
    assert got == {(call, kind, phrase) for call, text in texts for kind, phrase in known if phrase.lower() in text}
    assert (9_000_002, "buying_signal", "ab") in got


def test_channel_return_on_spend_keeps_spend_and_revenue(spark, data_dir):
    f = Feeds(spark, _sf(data_dir))
    for model in ("first", "last", "linear"):
        per_month = marketing.channel_return_on_spend(f.ad_conversions, f.marketing_touches, model)
        per_channel = {r.channel: r.revenue for r in marketing.attribute_revenue(f.ad_conversions, f.marketing_touches).where(F.col("model") == model).collect()}
        got = {r.channel: r.revenue for r in per_month.groupBy("channel").agg(F.sum("attributed_revenue").alias("revenue")).collect()}
        for channel, revenue in per_channel.items():
            assert abs(got[channel] - revenue) < 1e-6 * max(1.0, revenue), (model, channel)
        assert sum(v for c, v in got.items() if c not in per_channel) == 0
        spend = per_month.agg(F.sum("spend"), F.sum("touches")).first()
        feed = f.marketing_touches.agg(F.sum("cost"), F.count(F.lit(1))).first()
        assert spend[0] == feed[0] and spend[1] == feed[1]
        zero = per_month.where(F.col("spend") == 0)
        assert zero.where(F.col("return_on_spend").isNotNull()).count() == 0


def test_many_phrases_take_several_passes(spark, data_dir):
    calls = Feeds(spark, os.path.join(data_dir, "sf0.01")).sales_calls
    once = canon_rows(sales.extract_call_signals(calls).collect())
    assert once and once == canon_rows(sales.extract_call_signals(calls, at_once=3).collect())
