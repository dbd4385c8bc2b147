"""Account dimension: one speaking row per company, and rules read off it.

The company export re-sends companies under new ids with the domain in other
case or padding.  ``speaking_accounts`` keeps, per normalised domain, the row
with the latest ``updated_at`` (then the highest ``account_id``).  It is one
hash aggregate with map-side partial aggregation, so a company re-sent many
times does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.functions.text import norm, norm_name

CUSTOMER_STAGES = ("active", "at_risk", "won")


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row of ``df`` with the greatest ``order`` tuple per ``key``.

    Implemented as ``max_by`` over a struct rather than a window, so it keeps
    partial aggregation and never sorts a whole (possibly hot) key group.
    """
    others = [c for c in df.columns if c not in key]
    row = F.struct(*[F.col(c) for c in others])
    by = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*key).agg(F.max_by(row, by).alias("_r")).select(*key, "_r.*")


def speaking_accounts(accounts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per normalised domain; ``domain`` holds the normalised key.

    Rows with a NULL or empty domain are skipped.  ``columns`` names the
    columns to carry (all by default): the row is picked with ``max_by``
    over a struct, which keeps every carried column alive down to the scan,
    so callers that need a few columns should name them.  Adds
    ``name_key``, the company name in the form sales calls are matched on,
    when ``company_name`` is carried.
    """
    carried = [c for c in (accounts.columns if columns is None else columns) if c not in ("domain", "updated_at", "account_id")]
    keyed = accounts.select(norm("domain").alias("domain"), "updated_at", "account_id", *carried).where(
        F.col("domain").isNotNull() & (F.col("domain") != "")
    )
    latest = latest_per_key(keyed, ["domain"], ["updated_at", "account_id"])
    if "company_name" in carried:
        latest = latest.withColumn("name_key", norm_name("company_name"))
    return latest


def customers(accounts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Speaking accounts whose lifecycle stage makes them paying customers."""
    carried = None if columns is None else [*columns, "lifecycle_stage"]
    return speaking_accounts(accounts, carried).where(F.col("lifecycle_stage").isin(*CUSTOMER_STAGES))


# Lifecycle stage in each layer's vocabulary:
# stage -> (crm_company_stage, crm_contact_stage, lead_status, company_type, app_status)
STAGE_VOCABULARY = {
    "new_lead": ("lead", "salesqualifiedlead", "IN_PROGRESS", "PROSPECT", "Trial"),
    "trial": ("marketingqualifiedlead", "marketingqualifiedlead", "IN_PROGRESS", "PROSPECT", "Active"),
    "active": ("customer", "customer", "OPEN_DEAL", "PARTNER", "Active"),
    "at_risk": ("customer", "customer", "OPEN_DEAL", "PARTNER", "At Risk"),
    "stalled": ("salesqualifiedlead", "salesqualifiedlead", "IN_PROGRESS", "PROSPECT", "Trial"),
    "won": ("customer", "customer", "IN_PROGRESS", "PARTNER", "Active"),
    "churned": ("other", "other", "IN_PROGRESS", "PROSPECT", "Churned"),
}
# Any other stage, or NULL.
STAGE_FALLBACK = ("lead", "marketingqualifiedlead", "IN_PROGRESS", "PROSPECT", "Active")
VOCABULARY_COLUMNS = ("crm_company_stage", "crm_contact_stage", "lead_status", "company_type", "app_status")


def lookup(mapping: dict, key: F.Column, default=None) -> F.Column:
    """Value of a literal map at ``key``; ``default`` when absent or NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    value = F.try_element_at(F.create_map(*pairs), key)
    return value if default is None else F.coalesce(value, F.lit(default))


def conform_accounts(accounts: DataFrame, vocabulary: dict = STAGE_VOCABULARY, fallback=STAGE_FALLBACK) -> DataFrame:
    """Each account's lifecycle stage in every layer's vocabulary, plus annual revenue."""
    stage = F.col("lifecycle_stage")
    cols = [
        lookup({k: v[i] for k, v in vocabulary.items()}, stage, fallback[i]).alias(name)
        for i, name in enumerate(VOCABULARY_COLUMNS)
    ]
    annual = F.floor(F.col("mrr") * 12).cast("bigint").alias("annual_revenue")
    return accounts.select("account_id", *cols, annual)


def segment_accounts(accounts: DataFrame, stages=("at_risk", "stalled")) -> DataFrame:
    """Accounts whose lifecycle stage is one of ``stages`` (exact match)."""
    return accounts.where(F.col("lifecycle_stage").isin(*stages)).select(
        "account_id", "company_name", "domain", "lifecycle_stage"
    )


# Ideal customer profile.
ICP_MIN_EMPLOYEES = 50
ICP_EXCLUDED_INDUSTRIES = ("government", "defense")
ICP_TARGET_EMPLOYEES = (200, 5000)
ICP_TARGET_INDUSTRIES = ("fintech", "healthcare", "saas")


def icp_fit(
    accounts: DataFrame,
    min_employees: int = ICP_MIN_EMPLOYEES,
    excluded=ICP_EXCLUDED_INDUSTRIES,
    band=ICP_TARGET_EMPLOYEES,
    targets=ICP_TARGET_INDUSTRIES,
) -> DataFrame:
    """'disqualified', 'target' or 'other' against the ideal customer profile."""
    industry = F.lower(F.trim(F.col("industry")))
    emp = F.col("employee_count")
    disqualified = F.coalesce(emp < min_employees, F.lit(False)) | F.coalesce(industry.isin(*excluded), F.lit(False))
    target = F.coalesce(emp.between(*band), F.lit(False)) & F.coalesce(industry.isin(*targets), F.lit(False))
    fit = F.when(disqualified, "disqualified").when(target, "target").otherwise("other")
    return accounts.select("account_id", "employee_count", "industry", fit.alias("fit"))


def derive_deals(accounts: DataFrame, as_of: str, floor_amount: int = 4999, close_days: int = 30) -> DataFrame:
    """One CRM deal per account: name, annualised amount with a floor, close date, type, priority."""
    plan = F.col("plan_name")
    plan_title = F.concat(F.upper(F.substring(plan, 1, 1)), F.lower(F.substr(plan, F.lit(2))))
    stage = F.col("lifecycle_stage")
    return accounts.select(
        "account_id",
        F.concat(F.col("company_name"), F.lit(" — "), plan_title, F.lit(" Plan")).alias("deal_name"),
        F.greatest(F.floor(F.col("mrr") * 12), F.lit(floor_amount)).cast("bigint").alias("amount"),
        F.date_add(F.to_date(F.lit(as_of)), close_days).alias("close_date"),
        F.when(stage == "new_lead", "newbusiness").otherwise("existingbusiness").alias("deal_type"),
        F.when(stage.isin("at_risk", "stalled"), "high").otherwise("medium").alias("priority"),
    )


# Billing price list: price key -> (unit amount in cents, billing interval).
PRICES = {
    "starter": (100000, "month"),
    "pro": (500000, "month"),
    "starter_annual": (1000000, "year"),
    "pro_annual": (5000000, "year"),
}


def price_subscriptions(accounts: DataFrame, prices: dict = PRICES, trial_days: int = 14) -> DataFrame:
    """Billing price of each paying or trial account; plans without a price are flagged."""
    plan = F.lower(F.col("plan_name"))
    stage = F.col("lifecycle_stage")
    paying = stage.isin(*CUSTOMER_STAGES)
    key = F.when(paying & (F.col("billing_cycle") == "annual"), F.concat(plan, F.lit("_annual"))).otherwise(plan)
    cents = lookup({k: v[0] for k, v in prices.items()}, F.col("price_key"))
    interval = lookup({k: v[1] for k, v in prices.items()}, F.col("price_key"))
    dollars = F.col("unit_amount_cents").cast("decimal(20,2)") / 100
    mrr = F.when(F.col("billing_interval") == "month", dollars).when(
        F.col("billing_interval") == "year", F.round(dollars / 12, 2)
    )
    return (
        accounts.where(paying | (stage == "trial"))
        .select(
            "account_id",
            key.alias("price_key"),
            F.when(paying, 0).otherwise(trial_days).cast("int").alias("trial_days"),
        )
        .withColumn("unit_amount_cents", cents.cast("bigint"))
        .withColumn("billing_interval", interval)
        .select(
            "account_id",
            "price_key",
            "unit_amount_cents",
            "billing_interval",
            mrr.cast("decimal(18,2)").alias("mrr"),
            "trial_days",
            F.col("unit_amount_cents").isNull().alias("unpriced"),
        )
    )


def patch_account_status(accounts: DataFrame, snapshots: DataFrame, as_of: str) -> DataFrame:
    """Patch plan, MRR and headcount of each account from its latest snapshot before ``as_of``.

    Only matching rows change (and get ``updated_at = as_of``); snapshots of
    unknown accounts are ignored, so no row is ever inserted.
    """
    cutoff = F.lit(as_of).cast("timestamp")
    latest = latest_per_key(
        snapshots.where(F.col("captured_at") < cutoff).select(
            "account_id", "captured_at", "snapshot_id", "plan_type", "mrr", "employee_count"
        ),
        ["account_id"],
        ["captured_at", "snapshot_id"],
    ).select(
        "account_id",
        F.lit(True).alias("_hit"),
        F.col("plan_type").alias("_plan"),
        F.col("mrr").alias("_mrr"),
        F.col("employee_count").alias("_emp"),
    )
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return accounts.join(latest, "account_id", "left").select(
        "account_id",
        "domain",
        "lifecycle_stage",
        F.when(hit, F.lower("_plan")).otherwise(F.col("plan_name")).alias("plan_name"),
        F.when(hit, F.col("_mrr")).otherwise(F.col("mrr")).alias("mrr"),
        F.when(hit, F.col("_emp")).otherwise(F.col("employee_count")).alias("employee_count"),
        "created_at",
        F.when(hit, cutoff).otherwise(F.col("updated_at")).alias("updated_at"),
    )


# Sales pipeline order; closedwon and closedlost are terminal.
DEAL_STAGE_ORDER = (
    "appointmentscheduled",
    "qualifiedtobuy",
    "presentationscheduled",
    "decisionmakerboughtin",
    "contractsent",
    "closedwon",
)
CLOSED_STAGES = ("closedwon", "closedlost")


def next_stage(stage: F.Column, order=DEAL_STAGE_ORDER) -> F.Column:
    """The stage after ``stage``; closed and unknown stages stay."""
    return F.coalesce(lookup(dict(zip(order, order[1:])), stage), stage)


def advance_deals(deals: DataFrame, order=DEAL_STAGE_ORDER) -> DataFrame:
    """Old and new stage of each deal when all move one stage forward."""
    old = F.col("deal_stage")
    new = next_stage(old, order)
    return deals.select(
        "deal_id",
        old.alias("old_stage"),
        new.alias("new_stage"),
        F.coalesce(~new.eqNullSafe(old), F.lit(False)).alias("changed"),
    )


def open_deals(deals: DataFrame) -> DataFrame:
    """Deals not in a closed stage (NULL and unknown stages count as open)."""
    return deals.where(~F.coalesce(F.col("deal_stage").isin(*CLOSED_STAGES), F.lit(False)))


def global_rank(rows: DataFrame, key: str, seed: int = 42, buckets: int = 1024, extra: DataFrame | None = None) -> DataFrame:
    """Exact ranks 1..n of ``rows`` in seeded-hash order, without a global sort.

    Rows fall into ``buckets`` hash buckets; bucket sizes give each bucket's
    offset (a table of ``buckets`` rows, broadcast), and rows are only sorted
    inside their bucket.  Adds ``_rank`` and ``_n`` (the row count).  The
    ranking depends only on ``seed`` and the keys, not on partitioning.
    ``extra``, a one-row DataFrame, is attached to every row (its columns are
    carried through the bucket table).
    """
    hashed = rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))).withColumn(
        "_b", F.pmod(F.col("_h"), F.lit(buckets))
    )
    sizes = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    every = Window.partitionBy(F.lit(0))
    sizes = sizes.select(
        "_b",
        F.coalesce(F.sum("_size").over(every.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_offset"
        ),
        F.sum("_size").over(every).alias("_n"),
    )
    if extra is not None:
        sizes = sizes.withColumn("_j", F.lit(0)).join(extra.withColumn("_j", F.lit(0)), "_j").drop("_j")
    in_bucket = Window.partitionBy("_b").orderBy("_h", key)
    ranked = hashed.join(F.broadcast(sizes), "_b").withColumn("_rank", F.col("_offset") + F.row_number().over(in_bucket))
    return ranked.drop("_h", "_b", "_offset")


def sample_for_update(rows: DataFrame, key: str, seed: int = 42, divisor: int = 3, buckets: int = 1024) -> DataFrame:
    """Exactly ``max(1, n // divisor)`` rows (none from empty input), seeded.

    Rows are ranked by a seeded hash of ``key`` (``global_rank``) and the
    first ranks kept, so the sample is the same for the same seed and input
    whatever the partitioning.
    """
    ranked = global_rank(rows, key, seed, buckets)
    want = F.greatest(F.lit(1), F.floor(F.col("_n") / divisor))
    return ranked.where(F.col("_rank") <= want).drop("_n", "_rank")
