"""Loading jobs: feed -> validated table, rejects kept beside it.

Each job writes into a fresh run folder of the session's table store (see
``revlens.sources.store``) and returns the loaded table as read back.  Feeds
are Parquet unless ``fmt`` says ``json`` or ``csv``; lines of a text export
that cannot be read are kept as ``<feed>_unreadable`` with their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources import loaders
from revlens.sources.feeds import Feeds
from revlens.sources.store import TableStore

HISTORY_CUTOFF = "2024-01-01"


def _read(store: TableStore, spark: SparkSession, tables_dir: str, name: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return getattr(Feeds(spark, tables_dir), name)
    layer = Feeds(spark, tables_dir, fmt).layer(name)
    store.write_version(f"{name}_unreadable", layer.rejects)
    return layer.valid


def _publish(store: TableStore, table: str, loaded: loaders.Loaded) -> DataFrame:
    store.write_version(f"{table}_rejects", loaded.rejects)
    return store.write_version(table, loaded.valid)


def load_product_events(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Typed, de-duplicated product events; malformed rows quarantined with a reason."""
    store = TableStore.for_run(spark, "load_product_events")
    loaded = loaders.load_product_events(_read(store, spark, tables_dir, "product_events", fmt))
    return _publish(store, "product_events", loaded)


def load_tickets(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Support tickets with normalised requester e-mail; tickets without one quarantined."""
    store = TableStore.for_run(spark, "load_tickets")
    loaded = loaders.load_tickets(_read(store, spark, tables_dir, "tickets", fmt))
    return _publish(store, "tickets", loaded)


def load_subscriptions(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Validated subscriptions upserted by id, with churn dates."""
    store = TableStore.for_run(spark, "load_subscriptions")
    loaded = loaders.load_subscriptions(_read(store, spark, tables_dir, "subscriptions", fmt))
    return _publish(store, "subscriptions", loaded)


def load_crm_deals(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """CRM deals with parsed amounts; unreadable amounts recorded beside the table."""
    store = TableStore.for_run(spark, "load_crm_deals")
    loaded = loaders.load_crm_deals(_read(store, spark, tables_dir, "crm_deals", fmt))
    store.write_version("crm_deals_unparsed_amounts", loaded.rejects)
    return store.write_version("crm_deals", loaded.valid)


def load_ad_conversions(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Ad conversions once per event id; unknown event names quarantined."""
    store = TableStore.for_run(spark, "load_ad_conversions")
    loaded = loaders.load_ad_conversions(_read(store, spark, tables_dir, "ad_conversions", fmt))
    return _publish(store, "ad_conversions", loaded)


def load_marketing_touches(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Marketing touches with normalised e-mail; unknown channels quarantined."""
    store = TableStore.for_run(spark, "load_marketing_touches")
    loaded = loaders.load_marketing_touches(_read(store, spark, tables_dir, "marketing_touches", fmt))
    return _publish(store, "marketing_touches", loaded)


def _append_in_two_loads(store: TableStore, table: str, feed: DataFrame, key: str, old: F.Column) -> DataFrame:
    """Seed the ledger with the old rows, then append the whole feed by key."""
    store.append_new(table, feed.where(old), [key])
    store.append_new(table, feed, [key])
    return store.read(table).select(*feed.columns)


def load_sales_calls(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Calls appended by call id after checking required columns; a second load adds nothing."""
    store = TableStore.for_run(spark, "load_sales_calls")
    loaded = loaders.load_sales_calls(_read(store, spark, tables_dir, "sales_calls", fmt))
    store.write_version("sales_calls_rejects", loaded.rejects)
    store.append_new("sales_calls", loaded.valid, ["call_id"])
    store.append_new("sales_calls", loaded.valid, ["call_id"])
    return store.read("sales_calls").select(*loaded.valid.columns)


def load_account_snapshots(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Snapshot history: old snapshots first, then the whole feed appended by snapshot id."""
    store = TableStore.for_run(spark, "load_account_snapshots")
    feed = _read(store, spark, tables_dir, "account_snapshots", fmt)
    old = F.col("captured_at") < F.lit(HISTORY_CUTOFF).cast("timestamp")
    return _append_in_two_loads(store, "account_snapshots", feed, "snapshot_id", old)


def append_billing_charges(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Charge ledger: old charges first, then the whole feed appended; re-sent charges never double."""
    store = TableStore.for_run(spark, "append_billing_charges")
    feed = _read(store, spark, tables_dir, "billing_charges", fmt)
    old = F.col("charge_date") < F.lit(HISTORY_CUTOFF).cast("date")
    return _append_in_two_loads(store, "billing_charges", feed, "charge_id", old)


