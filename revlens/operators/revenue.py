"""Recurring revenue: MRR by month, the MRR bridge, retention, billing and collections.

Month-level metrics are measured at the first instant of the next month.  A
subscription is live at instant ``t`` when its billing has started
(``started_at + trial_days`` < t), it is not canceled before ``t`` and it has an
MRR.  Each subscription is expanded into the months it is live (a bounded
list per subscription) instead of joining subscriptions with a calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.numbers import MONEY, money_sum, ratio
from revlens.operators.accounts import latest_per_key
from revlens.operators.timeline import asof_attach, islands

def _one_month() -> F.Column:
    return F.expr("INTERVAL 1 MONTH")


def billing_start(subs: DataFrame) -> F.Column:
    return F.col("started_at") + F.make_interval(
        F.lit(0), F.lit(0), F.lit(0), F.coalesce(F.col("trial_days"), F.lit(0))
    )


def last_month(as_of: str) -> F.Column:
    """First day of the last completed month before ``as_of``."""
    return F.add_months(F.trunc(F.to_date(F.lit(as_of)), "month"), -1)


def month_calendar(subs: DataFrame, as_of: str) -> DataFrame:
    """Months from the earliest ``started_at`` month through the last completed month.

    A one-row aggregate exploded into at most a few hundred month rows.
    """
    first = subs.agg(F.trunc(F.to_date(F.min("started_at")), "month").alias("first"))
    end = last_month(as_of)
    return first.where(F.col("first") <= end).select(
        F.explode(F.sequence(F.col("first"), end, _one_month())).alias("month")
    )


def live_months(subs: DataFrame, as_of: str) -> DataFrame:
    """(subscription, account, month, mrr) for every month-end at which it is live."""
    start = F.trunc(F.to_date(billing_start(subs)), "month")
    stop = F.when(
        F.col("canceled_at").isNull(), last_month(as_of)
    ).otherwise(F.least(F.add_months(F.trunc(F.to_date("canceled_at"), "month"), -1), last_month(as_of)))
    # A cancel exactly on the month boundary is handled by the formula above:
    # the month m is live while m + 1 month <= canceled_at.
    bounded = subs.where(F.col("mrr").isNotNull()).select(
        "subscription_id", "account_id", "mrr", start.alias("_first"), stop.alias("_last")
    )
    return bounded.where(F.col("_first") <= F.col("_last")).select(
        "subscription_id",
        "account_id",
        "mrr",
        F.explode(F.sequence("_first", "_last", _one_month())).alias("month"),
    )


def account_month_mrr(subs: DataFrame, as_of: str) -> DataFrame:
    """Closing MRR per account and month in which it has a live subscription."""
    return live_months(subs, as_of).groupBy("account_id", "month").agg(F.sum("mrr").cast(MONEY).alias("closing"))


def mrr_by_month(subs: DataFrame, as_of: str) -> DataFrame:
    """MRR, ARR, paying accounts and month-over-month growth at each completed month end."""
    live = live_months(subs, as_of)
    monthly = live.groupBy("month").agg(
        F.sum("mrr").alias("mrr"),
        F.count_distinct(F.when(F.col("mrr") > 0, F.col("account_id"))).alias("paying_accounts"),
    )
    out = month_calendar(subs, as_of).join(monthly, "month", "left").select(
        "month",
        F.coalesce("mrr", F.lit(0)).cast(MONEY).alias("mrr"),
        F.coalesce("paying_accounts", F.lit(0)).cast("bigint").alias("paying_accounts"),
    )
    prev = F.lag("mrr").over(Window.partitionBy(F.lit(1)).orderBy("month"))
    return out.select(
        "month",
        "mrr",
        (F.col("mrr") * 12).cast(MONEY).alias("arr"),
        "paying_accounts",
        ratio(F.col("mrr") - prev, prev).alias("growth"),
    )


def account_bridge(subs: DataFrame, as_of: str) -> DataFrame:
    """Per account and month from its first live month: opening, closing and movement class.

    The grid is dense per account, so a month after the last live month shows
    closing 0 and the churn is seen.  Windows are per account over at most the
    number of months.
    """
    closing = account_month_mrr(subs, as_of)
    first = closing.groupBy("account_id").agg(F.min("month").alias("_first"))
    grid = first.select("account_id", F.explode(F.sequence("_first", last_month(as_of), _one_month())).alias("month"))
    dense = grid.join(closing, ["account_id", "month"], "left").withColumn(
        "closing", F.coalesce("closing", F.lit(0).cast(MONEY))
    )
    w = Window.partitionBy("account_id").orderBy("month")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    o = F.coalesce(F.lag("closing").over(w), F.lit(0).cast(MONEY))
    dense = dense.withColumn("opening", o).withColumn("_paid_before", F.coalesce(F.max("closing").over(before), F.lit(0)) > 0)
    c, o = F.col("closing"), F.col("opening")
    zero = F.lit(0).cast(MONEY)
    return dense.select(
        "account_id",
        "month",
        "opening",
        F.when((o == 0) & (c > 0) & ~F.col("_paid_before"), c).otherwise(zero).alias("new_mrr"),
        F.when((o == 0) & (c > 0) & F.col("_paid_before"), c).otherwise(zero).alias("reactivation"),
        F.when((o > 0) & (c > o), c - o).otherwise(zero).alias("expansion"),
        F.when((o > 0) & (c > 0) & (c < o), o - c).otherwise(zero).alias("contraction"),
        F.when((o > 0) & (c == 0), o).otherwise(zero).alias("churn"),
        "closing",
    )


BRIDGE_COLUMNS = ("opening", "new_mrr", "reactivation", "expansion", "contraction", "churn", "closing")


def mrr_waterfall(subs: DataFrame, as_of: str) -> DataFrame:
    """Monthly MRR bridge summed over accounts; every month of the calendar appears."""
    bridge = account_bridge(subs, as_of)
    sums = bridge.groupBy("month").agg(*[F.sum(c).alias(c) for c in BRIDGE_COLUMNS])
    return month_calendar(subs, as_of).join(sums, "month", "left").select(
        "month", *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in BRIDGE_COLUMNS]
    )


def revenue_retention(waterfall: DataFrame) -> DataFrame:
    """Net revenue retention and revenue churn rate per month (new and reactivated MRR excluded)."""
    o = F.col("opening")
    kept = o + F.col("expansion") - F.col("contraction") - F.col("churn")
    return waterfall.select("month", "opening", ratio(kept, o).alias("nrr"), ratio(F.col("churn"), o).alias("churn_rate"))


def cohort_retention(subs: DataFrame, as_of: str) -> DataFrame:
    """Accounts and MRR still paying, by first paying month and months since."""
    paying = account_month_mrr(subs, as_of).where(F.col("closing") > 0)
    cohort = paying.groupBy("account_id").agg(F.min("month").alias("cohort_month"))
    activity = (
        paying.join(cohort, "account_id")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum("closing").alias("mrr"))
    )
    grid = cohort.select("cohort_month").distinct().select(
        "cohort_month", F.explode(F.sequence("cohort_month", last_month(as_of), _one_month())).alias("month")
    )
    return grid.join(activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("mrr", F.lit(0)).cast(MONEY).alias("mrr"),
    )


def unit_economics(subs: DataFrame, touches: DataFrame, as_of: str, gross_margin: float = 0.8) -> DataFrame:
    """Monthly CAC, ARPU, churn rate, LTV, LTV:CAC and payback months."""
    bridge = account_bridge(subs, as_of)
    per_month = bridge.groupBy("month").agg(
        F.count_if(F.col("new_mrr") > 0).alias("new_customers"),
        F.count_if(F.col("closing") > 0).alias("customers"),
        F.sum("closing").alias("closing"),
        F.sum("opening").alias("opening"),
        F.sum("churn").alias("churn"),
    )
    spend = (
        touches.where(F.col("cost").isNotNull())
        .groupBy(F.trunc(F.to_date("touched_at"), "month").alias("month"))
        .agg(F.sum("cost").alias("spend"))
    )
    m = (
        month_calendar(subs, as_of)
        .join(per_month, "month", "left")
        .join(spend, "month", "left")
        .withColumn("spend", F.coalesce("spend", F.lit(0)))
    )
    cac = ratio(F.col("spend"), F.col("new_customers"))
    arpu = ratio(F.col("closing"), F.col("customers"))
    churn_rate = ratio(F.col("churn"), F.col("opening"))
    out = m.select(
        "month",
        F.col("spend").cast(MONEY).alias("spend"),
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        cac.alias("cac"),
        arpu.alias("arpu"),
        churn_rate.alias("churn_rate"),
    )
    ltv = ratio(F.col("arpu"), F.col("churn_rate"))
    out = out.withColumn("ltv", ltv)
    return out.select(
        "month", "spend", "new_customers", "cac", "arpu", "churn_rate", "ltv",
        ratio(F.col("ltv"), F.col("cac")).alias("ltv_to_cac"),
        ratio(F.col("cac"), F.col("arpu") * F.lit(gross_margin)).alias("payback_months"),
    )


# ----------------------------------------------------------------- billing
def billing_schedule(subs: DataFrame, as_of: str) -> DataFrame:
    """Expected invoices: one per 30-day (365 for annual) period after any trial."""
    length = F.when(F.col("billing_cycle") == "annual", 365).otherwise(30)
    s = billing_start(subs)
    bound = F.when(
        F.col("canceled_at").isNotNull(), F.least(F.col("canceled_at"), F.lit(as_of).cast("timestamp"))
    ).otherwise(F.lit(as_of).cast("timestamp"))
    span = F.unix_micros(bound) - F.unix_micros(s)
    period_micros = length.cast("long") * F.lit(86_400_000_000)
    periods = F.when(span > 0, F.ceil(span / period_micros)).otherwise(0).cast("int")
    base = subs.select(
        "subscription_id", "mrr", "billing_cycle", s.alias("_s"), length.alias("_len"), periods.alias("_n")
    ).where(F.col("_n") > 0)
    n = F.col("period_index")
    amount = F.when(F.col("billing_cycle") == "annual", F.col("mrr") * 12).otherwise(F.col("mrr"))
    expanded = base.select("*", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("period_index"))
    start_ts = F.col("_s") + F.make_interval(F.lit(0), F.lit(0), F.lit(0), n * F.col("_len"))
    end_ts = F.col("_s") + F.make_interval(F.lit(0), F.lit(0), F.lit(0), (n + 1) * F.col("_len"))
    return expanded.select(
        "subscription_id",
        n.cast("int").alias("period_index"),
        F.to_date(start_ts).alias("period_start"),
        F.to_date(end_ts).alias("period_end"),
        F.when(amount.isNotNull(), F.greatest(amount, F.lit(0))).cast(MONEY).alias("amount"),
    )


def subscription_charges(charges: DataFrame) -> DataFrame:
    """Distinct subscription charges (one row per charge id)."""
    return charges.where((F.col("kind") == "subscription") & F.col("subscription_id").isNotNull()).dropDuplicates(
        ["charge_id"]
    )


def invoice_summary(charges: DataFrame) -> DataFrame:
    """Attempts, billed periods, failures and failure rate per subscription."""
    c = subscription_charges(charges)
    return c.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("attempt") == 1).alias("periods"),
        F.count_if(F.col("status") == "open").alias("failures"),
    ).select("subscription_id", "attempts", "periods", "failures", ratio(F.col("failures"), F.col("periods")).alias("failure_rate"))


def invoice_failure_streaks(charges: DataFrame, min_length: int = 2) -> DataFrame:
    """Runs of consecutive billing periods whose first attempt failed."""
    firsts = subscription_charges(charges).where(F.col("attempt") == 1).withColumn(
        "_failed", F.coalesce(F.col("status") == "open", F.lit(False))
    )
    runs = islands(firsts, ["subscription_id"], F.struct("charge_date", "charge_id"), "_failed")
    return (
        runs.groupBy("subscription_id", "_island")
        .agg(
            F.min("charge_date").alias("streak_start"),
            F.max("charge_date").alias("streak_end"),
            F.count(F.lit(1)).alias("periods"),
        )
        .where(F.col("periods") >= min_length)
        .drop("_island")
    )


def _sweep_retries(events: Column, retry_days: int) -> Column:
    """Number of open attempts paired in one chain of same-amount charges.

    ``events`` is the chain's array of (charge_date, _paid), sorted.  Paid
    charges are taken in date order; each serves the oldest waiting open
    attempt dated before it and at most ``retry_days`` earlier.
    """
    start = F.struct(F.array().cast("array<date>").alias("waiting"), F.lit(0).alias("paired"))

    def step(acc: Column, e: Column) -> Column:
        day = e["charge_date"]
        live = F.filter(acc["waiting"], lambda w: F.datediff(day, w) <= retry_days)
        serves = (F.size(live) > 0) & (F.element_at(live, 1) < day)
        return (
            F.when(~e["_paid"], F.struct(F.array_append(acc["waiting"], day).alias("waiting"), acc["paired"].alias("paired")))
            .when(serves, F.struct(F.slice(live, 2, F.size(live) - 1).alias("waiting"), (acc["paired"] + 1).alias("paired")))
            .otherwise(F.struct(live.alias("waiting"), acc["paired"].alias("paired")))
        )

    return F.aggregate(events, start, step, lambda acc: acc["paired"])


def payment_recovery(charges: DataFrame, retry_days: int = 3) -> DataFrame:
    """Recovered and outstanding money per subscription with failed attempts.

    Each open attempt, in date order, takes the earliest unpaired paid charge
    of the same amount at most ``retry_days`` later.  All attempts share one
    window length, so this greedy pairing is a maximum matching, and within
    one subscription and amount it pairs as many attempts as a sweep over the
    paid charges that serves the oldest waiting attempt; only counts and the
    common amount reach the result, so both give the same row.

    Pairs never span a gap of more than ``retry_days`` between consecutive
    charges of one subscription and amount, so those charges are cut into
    chains at such gaps (a failure and its retries) and each chain is swept
    with ``aggregate`` over its sorted charges, inside the JVM.  The ordering
    window is keyed by subscription and amount, a bounded group of one
    charge per billing period and its retries.
    """
    c = (
        subscription_charges(charges)
        .where(F.col("status").isin("open", "paid"))
        .select("subscription_id", "amount", "charge_date", "charge_id", (F.col("status") == "paid").alias("_paid"))
    )
    w = Window.partitionBy("subscription_id", "amount").orderBy("charge_date", "charge_id")
    gap = F.datediff(F.col("charge_date"), F.lag("charge_date").over(w))
    chained = c.withColumn(
        "_chain",
        F.sum((gap.isNull() | (gap > retry_days)).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    )
    chains = (
        chained.groupBy("subscription_id", "amount", "_chain")
        .agg(
            F.count_if(~F.col("_paid")).alias("_opens"),
            F.array_sort(F.collect_list(F.struct("charge_date", "_paid"))).alias("_events"),
        )
        .where(F.col("_opens") > 0)
        .withColumn("_paired", _sweep_retries(F.col("_events"), retry_days))
    )
    return chains.groupBy("subscription_id").agg(
        F.sum("_opens").alias("failed_attempts"),
        F.sum("_paired").alias("recovered_attempts"),
        money_sum(F.col("amount") * F.col("_paired")).alias("recovered_amount"),
        money_sum(F.col("amount") * (F.col("_opens") - F.col("_paired"))).alias("outstanding_amount"),
    )


def revenue_mix(charges: DataFrame, subs: DataFrame) -> DataFrame:
    """Collected revenue per month by type and item, with subtotals and a monthly total, told apart by ``level``."""
    paid = charges.where(F.col("status") == "paid").dropDuplicates(["charge_id"])
    plans = subs.select("subscription_id", F.col("plan_name").alias("_plan"))
    typed = paid.join(plans, "subscription_id", "left").where(F.col("kind").isin("subscription", "one_time"))
    rows = typed.select(
        F.trunc("charge_date", "month").alias("month"),
        F.when(F.col("kind") == "subscription", "recurring").otherwise("one_time").alias("revenue_type"),
        F.when(F.col("kind") == "subscription", F.col("_plan")).otherwise(F.col("description")).alias("item"),
        "amount",
    )
    level = F.when(F.col("_g") == 0, "item").when(F.col("_g") == 1, "type").otherwise("total")
    return (
        rows.rollup("month", "revenue_type", "item")
        .agg(F.sum("amount").cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("charges"), F.grouping_id().alias("_g"))
        .where(F.col("_g") < 7)
        .select("month", level.alias("level"), "revenue_type", "item", "amount", "charges")
    )


def reconcile_crm_billing(deals: DataFrame, subs: DataFrame, as_of: str) -> DataFrame:
    """Accounts with a won deal but no live subscription, and the reverse."""
    t = F.lit(as_of).cast("timestamp")
    won = deals.where((F.col("deal_stage") == "closedwon") & F.col("account_id").isNotNull()).select("account_id").distinct()
    live = (
        subs.where((F.col("started_at") < t) & (F.col("canceled_at").isNull() | (F.col("canceled_at") >= t)))
        .where(F.col("account_id").isNotNull())
        .select("account_id")
        .distinct()
    )
    a = won.join(live, "account_id", "left_anti").select("account_id", F.lit("won_without_subscription").alias("issue"))
    b = live.join(won, "account_id", "left_anti").select(
        "account_id", F.lit("subscription_without_won_deal").alias("issue")
    )
    return a.unionByName(b)


def status_at_charge_time(charges: DataFrame, subs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each subscription charge with its account's snapshot status and plan valid at the charge date."""
    c = (
        charges.where(F.col("subscription_id").isNotNull())
        .dropDuplicates(["charge_id"])
        .join(subs.select("subscription_id", "account_id").dropDuplicates(["subscription_id"]), "subscription_id")
        .select("charge_id", "account_id", "charge_date")
    )
    return asof_attach(
        c, snapshots, "account_id", "charge_date", "captured_at", "snapshot_id", ["status", "plan_type"]
    ).select("charge_id", "account_id", "charge_date", "status", "plan_type")


# Asset tiers and plan contracts: plan -> (included assets, yearly contract value).
ASSET_TIERS = ((500, "Starter"), (5000, "Pro"))
TOP_TIER = "Enterprise"
PLAN_CONTRACTS = {"free": (500, 0), "starter": (500, 12000), "pro": (5000, 60000), "enterprise": (10000, 120000)}


def usage_overage(snapshots: DataFrame, as_of: str) -> DataFrame:
    """Tier required by each account's latest asset count, and the overage owed."""
    latest = latest_per_key(
        snapshots.where((F.col("captured_at") < F.lit(as_of).cast("timestamp")) & F.col("asset_count").isNotNull()).select(
            "account_id", "captured_at", "snapshot_id", "plan_type", "asset_count"
        ),
        ["account_id"],
        ["captured_at", "snapshot_id"],
    )
    assets = F.col("asset_count")
    tier = None
    for limit, name in ASSET_TIERS:
        tier = F.when(assets <= limit, name) if tier is None else tier.when(assets <= limit, name)
    tier = tier.otherwise(TOP_TIER)
    plan = F.lower(F.col("plan_type"))
    included = None
    value = None
    for p, (inc, val) in PLAN_CONTRACTS.items():
        included = F.when(plan == p, inc) if included is None else included.when(plan == p, inc)
        value = F.when(plan == p, val) if value is None else value.when(plan == p, val)
    over = F.greatest(assets - F.col("included_assets"), F.lit(0)).cast("decimal(20,2)")
    return latest.select(
        "account_id", "plan_type", "asset_count", tier.alias("required_tier"),
        included.cast("int").alias("included_assets"), value.alias("_value"),
    ).select(
        "account_id", "plan_type", "asset_count", "required_tier", "included_assets",
        F.round(over * F.col("_value") / F.col("included_assets"), 2).cast(MONEY).alias("overage"),
    )


def reconcile_invoices(subs: DataFrame, charges: DataFrame, as_of: str) -> DataFrame:
    """Every expected invoice against the charges made for it, and the charges that belong to none.

    Periods of one subscription are equally long, so a charge's period follows
    from its date, and both sides meet by equality.
    """
    start, length = F.to_date(billing_start(subs)), F.when(F.col("billing_cycle") == "annual", 365).otherwise(30)
    terms = subs.select("subscription_id", start.alias("_start"), length.alias("_length"))
    made = charges.where("kind = 'subscription'").dropDuplicates(["charge_id"]).join(terms, "subscription_id", "left")
    period = F.floor(F.date_diff("charge_date", "_start") / F.col("_length")).cast("int")
    paid = F.sum(F.when(F.col("status") == "paid", F.col("amount")))
    billed = made.groupBy("subscription_id", period.alias("period_index")).agg(F.count("*").alias("attempts"), paid.alias("collected"))
    due = billing_schedule(subs, as_of).select("subscription_id", "period_index", F.col("amount").alias("expected"), F.lit(True).alias("_due"))
    both = due.join(billed, ["subscription_id", "period_index"], "full_outer").withColumn("collected", F.coalesce("collected", F.lit(0)))
    collected, expected = F.col("collected"), F.col("expected")
    finding = (
        F.when(expected.isNull(), "unpriced").when(collected == expected, "ok").when(F.col("attempts").isNull(), "missing")
        .when(collected < expected, "short").otherwise("over")
    )
    found = both.where("_due").select(
        "subscription_id", "period_index", "expected", F.coalesce("attempts", F.lit(0)).alias("attempts"), collected.cast(MONEY).alias("collected"), finding.alias("finding")
    )
    stray = both.where("_due IS NULL").groupBy("subscription_id").agg(F.sum("attempts").alias("attempts"), F.sum("collected").cast(MONEY).alias("collected"))
    return found.unionByName(stray.withColumn("finding", F.lit("unexpected")), allowMissingColumns=True)


def revenue_recognition(charges: DataFrame, subs: DataFrame, as_of: str) -> DataFrame:
    """Collected, recognised and deferred revenue per month.

    A charge is earned day by day, in whole cents rounded down.  Charges of
    one day, amount and length are earned alike, so they are counted first;
    each such group then has one row per month of its service, not per day.
    """
    paid = charges.where((F.col("status") == "paid") & (F.col("charge_date") < F.lit(as_of))).dropDuplicates(["charge_id"])
    annual = subs.where("billing_cycle = 'annual'").select("subscription_id", F.lit(365).alias("_annual"))
    recurring = F.coalesce(F.col("kind") == "subscription", F.lit(False))
    days = F.when(recurring, F.coalesce("_annual", F.lit(30))).otherwise(1)
    alike = paid.join(annual, "subscription_id", "left").groupBy("charge_date", (F.col("amount") * 100).cast("long").alias("cents"), days.alias("days")).agg(F.count("*").alias("n"))

    first, last = F.trunc("charge_date", "month"), F.trunc(F.date_add("charge_date", F.col("days") - 1), "month")
    served = alike.select("*", F.explode(F.sequence(first, F.least(last, last_month(as_of)), _one_month())).alias("month"))

    def earned(until: Column) -> Column:
        total = F.col("cents") * F.least(F.greatest(F.date_diff(until, "charge_date"), F.lit(0)), "days")
        return (total - F.pmod(total, "days")) / F.col("days")

    recognised = F.col("n") * (earned(F.add_months("month", 1)) - earned(F.col("month")))
    collected = F.when(F.col("month") == first, F.col("n") * F.col("cents")).otherwise(0)
    sums = served.groupBy("month").agg(F.sum(collected).alias("collected"), F.sum(recognised.cast("long")).alias("recognised"))
    calendar = paid.agg(F.trunc(F.min("charge_date"), "month").alias("first")).where("first IS NOT NULL")
    months = calendar.select(F.explode(F.sequence("first", last_month(as_of), _one_month())).alias("month")).join(sums, "month", "left")
    months = months.fillna(0, ["collected", "recognised"])
    deferred = F.sum(F.col("collected") - F.col("recognised")).over(Window.partitionBy(F.lit(1)).orderBy("month"))
    money = {"collected": F.col("collected"), "recognised": F.col("recognised"), "deferred": deferred}
    return months.select("month", *((c.cast("decimal(20,0)") / 100).cast(MONEY).alias(name) for name, c in money.items()))


def lost_customers(subs: DataFrame, as_of: str) -> DataFrame:
    """Accounts that paid before ``as_of`` and no longer do: (account_id, churned_at, lost_mrr)."""
    begun = subs.where("mrr IS NOT NULL").withColumn("_begins", billing_start(subs))
    end = F.lit(as_of).cast("timestamp")
    paid = (F.col("mrr") > 0) & (F.col("_begins") < end) & (F.col("canceled_at").isNull() | (F.col("canceled_at") > F.col("_begins")))
    left = begun.where(paid).groupBy("account_id").agg(
        F.max("canceled_at").alias("churned_at"), F.bool_and(F.coalesce(F.col("canceled_at") < end, F.lit(False))).alias("_left")
    )
    left = left.where("_left").drop("_left")
    live = (F.col("_begins") < F.col("churned_at")) & (F.col("canceled_at").isNull() | (F.col("canceled_at") >= F.col("churned_at")))
    return begun.join(left, "account_id").where(live).groupBy("account_id", "churned_at").agg(F.sum("mrr").cast(MONEY).alias("lost_mrr"))
