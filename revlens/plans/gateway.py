"""Gateway jobs over the request log (batch form of the live paths)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import gateway as ops
from revlens.sources.feeds import Feeds
from revlens.sources.standing import Change, StandingTables
from revlens.sources.store import TableStore, cut_lineage
from revlens.streaming import apply


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.first_copies(Feeds(spark, tables_dir).gateway_requests)


def _publish(spark: SparkSession, job: str, table: str, loaded) -> DataFrame:
    store = TableStore.for_run(spark, job)
    store.write_version(f"{table}_rejects", loaded.rejects)
    return store.write_version(table, loaded.valid)


def normalize_signup_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signup requests normalised into leads; requests without an e-mail quarantined."""
    return _publish(spark, "normalize_signup_leads", "leads", ops.normalize_signup_leads(_requests(spark, tables_dir)))


def triage_support_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support requests turned into tickets; requests without an e-mail quarantined."""
    return _publish(spark, "triage_support_requests", "tickets", ops.triage_support_requests(_requests(spark, tables_dir)))


def route_gateway_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-layer actions of every accepted gateway request."""
    f = Feeds(spark, tables_dir)
    accepted = ops.accept_requests(_requests(spark, tables_dir)).valid
    return ops.route_actions(accepted, f.contacts)


def get_or_create_contacts(spark: SparkSession, tables_dir: str, tables: StandingTables | None = None) -> DataFrame:
    """Signup e-mails resolved to contacts; new ones join the standing contacts, so that they exist next time.

    Without ``tables`` new ones are filled from the feeds first.
    """
    feeds = Feeds(spark, tables_dir)
    tables = tables or StandingTables.for_run(spark, "get_or_create_contacts")
    apply.open_contacts(tables, feeds)
    contacts = tables.read("contacts")
    resolved = cut_lineage(ops.get_or_create_contacts(feeds.gateway_requests, contacts))
    times = feeds.gateway_requests.groupBy("request_id").agg(F.min("ts").alias("created_at"))
    created = resolved.where("NOT existed").join(times, "request_id").withColumn("updated_at", F.col("created_at"))
    created = created.withColumn("email_key", F.col("email")).withColumn("lifecycle_stage", F.lit("lead"))
    tables.commit([Change("contacts", apply.as_table(created, contacts))])
    return resolved


def apply_gateway_log(spark: SparkSession, tables_dir: str, tables: StandingTables | None = None) -> DataFrame:
    """Request log applied to the standing contacts, deals and tickets; what it did to each of them.

    Without ``tables`` new ones are filled from the feeds first.
    """
    feeds = Feeds(spark, tables_dir)
    tables = tables or StandingTables.for_run(spark, "apply_gateway_log")
    apply.open_tables(tables, feeds)
    apply.apply_requests(tables, feeds.gateway_requests, f"log of {tables_dir}")
    return apply.outcomes(tables)
