"""Hand-built inputs with hand-computed results for the operators' rules and edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens.operators import accounts, health, history, marketing, revenue, sales
from revlens.functions.text import event_domain, norm

T0 = dt.datetime(2024, 1, 30)


def test_norm_strips_unicode_white_space(spark):
    df = spark.createDataFrame([("\t Ada@North.example\n",), (" x@Y.example　",), (None,)], "e string")
    assert [r[0] for r in df.select(norm("e")).collect()] == ["ada@north.example", "x@y.example", None]


def test_event_domain_forms(spark):
    df = spark.createDataFrame([(" A@B.Example ",), ("user_acme_example",), ("anonymous",)], "d string")
    assert [r[0] for r in df.select(event_domain("d")).collect()] == ["b.example", "acme.example", None]


def test_email_hash_example(spark):
    # Made-up contact e-mail for the test.
    rows = [("e1", "Lead", 0, None, "u", ("\tAda@North.example\n", None, None, None), None),
            ("e2", "Lead", 0, None, "u", ("", None, None, "   "), None)]
    schema = ("event_id string, event_name string, event_time bigint, action_source string, event_source_url string, "
              "user_data struct<email: string, first_name: string, last_name: string, phone: string>, "
              "custom_data struct<content_name: string, content_category: string, value: decimal(18,2), currency: string, company: string, job_title: string>")
    out = {r.event_id: r for r in marketing.hash_ad_conversions(spark.createDataFrame(rows, schema)).collect()}
    assert out["e1"].em == "242229acec9e2946250f52a034e2ccb1c39a96a989e8703dffad4b703ffc4bd9"
    assert out["e1"].action_source == "website"
    assert out["e2"].em is None
    # Only spaces hashes the empty string.
    assert out["e2"].ph == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_lead_score_bands(spark):
    df = spark.createDataFrame([(i, s, "x") for i, s in enumerate([24, 25, 44, 45, 69, 70])] + [(9, None, None)],
                               "contact_id long, lead_score int, raw_source string")
    got = [r.score_stage for r in sales.classify_contacts(df).orderBy("contact_id").collect()]
    assert got == ["lead", "marketingqualifiedlead", "marketingqualifiedlead", "salesqualifiedlead",
                   "salesqualifiedlead", "customer", None]


def test_advance_deals_stages(spark):
    df = spark.createDataFrame([(1, "contractsent"), (2, "closedlost"), (3, "mystery"), (4, None)], "deal_id long, deal_stage string")
    got = {r.deal_id: (r.new_stage, r.changed) for r in accounts.advance_deals(df).collect()}
    assert got == {1: ("closedwon", True), 2: ("closedlost", False), 3: ("mystery", False), 4: (None, False)}


@pytest.mark.parametrize("n,want", [(0, 0), (1, 1), (5, 1), (6, 2), (3000, 1000)])
def test_sample_sizes(spark, n, want):
    df = spark.range(n).withColumnRenamed("id", "deal_id")
    picked = accounts.sample_for_update(df, "deal_id", seed=3)
    assert picked.count() == want
    again = accounts.sample_for_update(df.repartition(5), "deal_id", seed=3)
    assert sorted(r[0] for r in picked.collect()) == sorted(r[0] for r in again.collect())


def test_scd2_versions(spark):
    rows = [(i, 7, T0 + dt.timedelta(days=i), s, "Pro", Decimal("1.00"), T0) for i, s in enumerate(["A", "A", "B", None, "A"])]
    df = spark.createDataFrame(rows, "snapshot_id long, account_id long, captured_at timestamp, status string, plan_type string, mrr decimal(18,2), updated_at timestamp")
    versions = history.scd2_history(df).orderBy("valid_from").collect()
    assert [v.status for v in versions] == ["A", "B", None, "A"]
    assert [v.is_current for v in versions] == [False, False, False, True]
    assert versions[0].valid_to == versions[1].valid_from


def _alerts(spark, times):
    rows = [(i, "ops@acme.example", "Feature Used", t, '{"feature_action":"latency_alert"}') for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "event_id long, distinct_id string, event string, ts timestamp, properties string")


def test_alert_burst_threshold(spark):
    five = [T0 + dt.timedelta(days=i) for i in range(5)]
    assert health.alert_bursts(_alerts(spark, five)).count() == 0
    six = five + [T0 + dt.timedelta(days=6, hours=23)]
    got = health.alert_bursts(_alerts(spark, six)).collect()
    assert len(got) == 1 and got[0].alerts_in_window == 6
    # Exactly seven days back is outside the window (t - 7 days, t].
    edge = five + [T0 + dt.timedelta(days=7)]
    assert health.alert_bursts(_alerts(spark, edge)).count() == 0


def test_alert_bursts_match_a_plain_window(spark):
    times = [T0 + dt.timedelta(hours=5 * i + (i % 3)) for i in range(120)]
    df = _alerts(spark, times)
    got = {r.event_id: r.alerts_in_window for r in health.alert_bursts(df).collect()}
    brute = {}
    for i, t in enumerate(times):
        n = sum(1 for u in times if t - dt.timedelta(days=7) < u <= t)
        if n > 5:
            brute[i] = n
    assert got == brute


def _charges(spark, rows):
    return spark.createDataFrame(
        [(cid, 1, None, d, Decimal(a), "usd", st, "subscription", None, att, "card") for cid, d, a, st, att in rows],
        "charge_id long, subscription_id long, customer_email string, charge_date date, amount decimal(18,2), currency string, "
        "status string, kind string, description string, attempt int, payment_method string",
    )


def test_payment_recovery_pairs_retry(spark):
    d = dt.date(2024, 1, 1)
    df = _charges(spark, [(1, d, "1000", "open", 1), (2, d + dt.timedelta(days=3), "1000", "paid", 2),
                          (3, d + dt.timedelta(days=30), "1000", "open", 1), (4, d + dt.timedelta(days=34), "1000", "paid", 2)])
    r = revenue.payment_recovery(df).collect()[0]
    assert (r.failed_attempts, r.recovered_attempts) == (2, 1)
    assert r.recovered_amount == Decimal("1000.00") and r.outstanding_amount == Decimal("1000.00")


def test_failure_streaks(spark):
    d = dt.date(2024, 1, 1)
    st = ["open", "open", "paid", "open", "open", "open", "paid"]
    df = _charges(spark, [(i, d + dt.timedelta(days=30 * i), "10", s, 1) for i, s in enumerate(st)])
    got = sorted((r.periods, r.streak_start) for r in revenue.invoice_failure_streaks(df).collect())
    assert got == [(2, d), (3, d + dt.timedelta(days=90))]


def test_waterfall_classes(spark):
    # MRR 1000, 5000, 1000, 0, 1000 in consecutive months: one subscription per month.
    rows = []
    for i, m in enumerate([1000, 5000, 1000, 0, 1000]):
        start = dt.datetime(2024, 1 + i, 1)
        end = dt.datetime(2024, 2 + i, 1)
        if m:
            rows.append((i, 1, Decimal(m), 0, start, end))
    subs = spark.createDataFrame(rows, "subscription_id long, account_id long, mrr decimal(18,2), trial_days int, started_at timestamp, canceled_at timestamp")
    w = {r.month.month: r for r in revenue.mrr_waterfall(subs, "2024-07-01").collect()}
    assert w[1].new_mrr == 1000 and w[2].expansion == 4000 and w[3].contraction == 4000
    assert w[4].churn == 1000 and w[5].reactivation == 1000
    for r in w.values():
        assert r.opening + r.new_mrr + r.reactivation + r.expansion - r.contraction - r.churn == r.closing


def test_usage_overage_example(spark):
    snaps = spark.createDataFrame([(1, 9, T0, "Active", "enterprise", Decimal(1), 10, 12400, T0)],
                                  "snapshot_id long, account_id long, captured_at timestamp, status string, plan_type string, mrr decimal(18,2), employee_count int, asset_count int, updated_at timestamp")
    r = revenue.usage_overage(snaps, "2024-07-01").collect()[0]
    assert r.overage == Decimal("28800.00") and r.required_tier == "Enterprise" and r.included_assets == 10000



def test_parse_object_only_accepts_objects(spark):
    from revlens.functions import jsonx

    rows = [(' \n{"a": 1}', True), ('{"a": {"b": [1]}}', True), ("[1, 2]", False), ('"text"', False), ("null", False),
            ('{"a": ', False), ("", False), (None, False), ('{"a": 1} x', False), ("7", False)]
    df = spark.createDataFrame(rows, "t string, want boolean")
    got = df.select("want", jsonx.parse_object("t").isNotNull().alias("got")).collect()
    assert all(r.want == r.got for r in got), got


def test_date_dimension_days_and_flags(spark):
    from revlens.operators.calendar import date_dimension

    cal = date_dimension(spark, "2024-07-01")
    assert cal.count() == 1096
    rows = {r.date_day: r for r in cal.where(F.col("date_day").isin("2024-03-31", "2024-07-01", "2024-02-29")).collect()}
    q_end = rows[dt.date(2024, 3, 31)]
    assert (q_end.day_name, q_end.day_of_week, q_end.is_weekend, q_end.is_month_end, q_end.is_quarter_end) == ("Sunday", 6, True, True, True)
    run_day = rows[dt.date(2024, 7, 1)]
    assert (run_day.day_of_week, run_day.week_of_year, run_day.quarter, run_day.month_name) == (0, 27, 3, "July")
    leap = rows[dt.date(2024, 2, 29)]
    assert leap.is_month_end and not leap.is_quarter_end
    first, last = cal.agg(F.min("date_day"), F.max("date_day")).first()
    assert (first, last) == (dt.date(2022, 7, 2), dt.date(2025, 7, 1))
