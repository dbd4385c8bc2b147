"""Identity, integrity and history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import history, identity as ops
from revlens.sources.feeds import Feeds
from revlens.sources.store import TableStore


def identity_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every layer's account key resolved to a domain, written as the crosswalk table."""
    f = Feeds(spark, tables_dir)
    frames = {layer: getattr(f, layer) for layer in ops.CROSSWALK_KEYS}
    walk = ops.identity_crosswalk(f.accounts, ops.CROSSWALK_KEYS, frames)
    return TableStore.for_run(spark, "identity_crosswalk").write_version("crosswalk", walk)


def account_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account records of the same company, clustered transitively; written as a table."""
    f = Feeds(spark, tables_dir)
    clusters = ops.identity_clusters(f.accounts, f.contacts)
    return TableStore.for_run(spark, "account_identity_clusters").write_version("account_clusters", clusters)


def layer_diff_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains known only to the CRM, only to the product stream, or to both."""
    f = Feeds(spark, tables_dir)
    return ops.layer_diff_domains(f.accounts, f.product_events)


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphaned references and repeated keys per check, written as the audit table."""
    audit = ops.integrity_audit(Feeds(spark, tables_dir))
    return TableStore.for_run(spark, "integrity_audit").write_version("integrity_audit", audit)


def build_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed CRM association edges, written as the edge table."""
    f = Feeds(spark, tables_dir)
    edges = ops.build_associations(f.contacts, f.crm_deals, f.accounts)
    return TableStore.for_run(spark, "build_associations").write_version("associations", edges)


def account_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity log per account across every layer."""
    return ops.account_timeline(Feeds(spark, tables_dir))


def company_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company snapshots collapsed into versions, written as the history table."""
    versions = history.scd2_history(Feeds(spark, tables_dir).account_snapshots)
    return TableStore.for_run(spark, "company_history_scd2").write_version("company_history", versions)


def status_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and plan moves between consecutive snapshots, flagged against the allowed moves."""
    return history.transition_matrix(Feeds(spark, tables_dir).account_snapshots)
