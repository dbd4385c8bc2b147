"""Account and deal jobs: conforming, pricing, patching and upserting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import norm
from revlens.operators import accounts as ops
from revlens.operators.merge import duplicate_accounts, upsert_by_key
from revlens.plans import AS_OF
from revlens.sources.feeds import Feeds
from revlens.sources.loaders import first_failing, split_rejects
from revlens.sources.schemas import feed_schema
from revlens.sources.standing import Change, StandingTables, hashed_slices
from revlens.sources.store import TableStore, cut_lineage

HISTORY_CUTOFF = "2024-01-01"


def conform_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's lifecycle stage in every layer's vocabulary, with annual revenue."""
    return ops.conform_accounts(Feeds(spark, tables_dir).accounts)


def segment_accounts(spark: SparkSession, tables_dir: str, stages=("at_risk", "stalled")) -> DataFrame:
    """Accounts in the chosen lifecycle stages."""
    return ops.segment_accounts(Feeds(spark, tables_dir).accounts, stages)


def icp_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ideal-customer-profile fit of every account."""
    return ops.icp_fit(Feeds(spark, tables_dir).accounts)


def derive_deals(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One CRM deal per account derived from its plan and MRR."""
    return ops.derive_deals(Feeds(spark, tables_dir).accounts, as_of)


def price_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing price of each paying or trial account, unpriced plans flagged."""
    return ops.price_subscriptions(Feeds(spark, tables_dir).accounts)


def patch_account_status(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Accounts patched from their latest snapshot, published as a new table version."""
    f = Feeds(spark, tables_dir)
    store = TableStore.for_run(spark, "patch_account_status")
    patched = ops.patch_account_status(f.accounts, f.account_snapshots, as_of)
    return store.write_version("accounts", patched)


def advance_deals(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every deal moved one stage forward: the deals become a new table version, the stage changes are returned."""
    deals = Feeds(spark, tables_dir).crm_deals
    store = store or TableStore.for_run(spark, "advance_deals")
    store.write_version("crm_deals", deals.withColumn("deal_stage", ops.next_stage(F.col("deal_stage"))))
    return ops.advance_deals(deals)


def sample_for_update(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A seeded third (at least one) of the open deals."""
    deals = ops.open_deals(Feeds(spark, tables_dir).crm_deals).select("deal_id", "deal_stage")
    return ops.sample_for_update(deals, "deal_id", seed=seed)


def _two_step_upsert(
    spark: SparkSession, job: str, table: str, keyed: DataFrame, key_ok: F.Column, order: list[str], keep: list[str]
) -> DataFrame:
    """Load the rows before the cutoff as the target, then upsert the later rows as one batch."""
    split = split_rejects(keyed, first_failing([(key_ok, f"no usable {keyed.columns[0]}")]))
    store = TableStore.for_run(spark, job)
    store.write_version(f"{table}_rejects", split.rejects)
    cutoff = F.lit(HISTORY_CUTOFF).cast("timestamp")
    key = keyed.columns[0]
    first = store.write_version(table, upsert_by_key(None, split.valid.where(F.col("updated_at") < cutoff), key, order, keep))
    merged = upsert_by_key(first, split.valid.where(F.col("updated_at") >= cutoff), key, order, keep)
    return store.write_version(table, merged)


ACCOUNT_COLUMNS = [
    "account_id", "company_name", "industry", "employee_count", "lifecycle_stage",
    "plan_name", "billing_cycle", "mrr", "created_at", "updated_at",
]


def upsert_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company table keyed by normalised domain, keeping surrogate ids and first creation times."""
    feed = Feeds(spark, tables_dir).accounts
    keyed = feed.select(norm("domain").alias("domain"), *ACCOUNT_COLUMNS)
    ok = F.col("domain").isNotNull() & (F.col("domain") != "")
    return _two_step_upsert(
        spark, "upsert_accounts", "accounts", keyed, ok, ["updated_at", "account_id"], ["account_id", "created_at"]
    )


CONTACT_COLUMNS = [
    "contact_id", "account_id", "first_name", "last_name", "job_title", "lead_score",
    "raw_source", "lifecycle_stage", "created_at", "updated_at",
]


def upsert_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact table keyed by normalised e-mail, keeping contact ids and first creation times."""
    feed = Feeds(spark, tables_dir).contacts
    keyed = feed.select(norm("email").alias("email"), *CONTACT_COLUMNS)
    ok = F.col("email").isNotNull() & F.col("email").contains("@")
    return _two_step_upsert(
        spark, "upsert_contacts", "contacts", keyed, ok, ["updated_at", "contact_id"], ["contact_id", "created_at"]
    )


ACCOUNT_CHILDREN = ("contacts", "subscriptions", "crm_deals", "account_snapshots")


def merge_duplicate_accounts(spark: SparkSession, tables_dir: str, tables: StandingTables | None = None) -> DataFrame:
    """Companies stored twice become one account; returns the rows of other tables that moved to it.

    Accounts and the tables that refer to them change in one commit, and only
    slices that hold moved rows are written.  Without ``tables`` new ones are
    filled from the feeds first.
    """
    feeds = Feeds(spark, tables_dir)
    tables = tables or StandingTables.for_run(spark, "merge_duplicate_accounts")
    for name in ("accounts", *ACCOUNT_CHILDREN):
        if not tables.has(name):
            rows = getattr(feeds, name)
            tables.create(name, rows, feed_schema(name).fields[0].name, hashed_slices(rows, "account_id"))
    accounts = tables.read("accounts")
    merged = cut_lineage(duplicate_accounts(accounts))
    changes = [Change("accounts", accounts.limit(0), gone=merged)]
    moved = None
    for name in ACCOUNT_CHILDREN:
        rows = cut_lineage(tables.rows_with(name, "account_id", merged).join(merged, "account_id"))
        changes.append(Change(name, rows.withColumn("account_id", F.col("survivor")), gone=rows))
        row_id = F.col(feed_schema(name).fields[0].name)
        move = rows.select(F.lit(name).alias("table_name"), row_id.alias("row_id"), F.col("account_id").alias("old_account_id"), F.col("survivor").alias("new_account_id"))
        moved = move if moved is None else moved.unionByName(move)
    if not merged.isEmpty():
        tables.commit(changes)
    return moved
