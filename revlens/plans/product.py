"""Product-analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import product as ops
from revlens.sources.feeds import Feeds
from revlens.sources.store import TableStore


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Feeds(spark, tables_dir).product_events


def flatten_product_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed columns from product event properties, one row per event id."""
    return ops.flatten_events(_events(spark, tables_dir))


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed up -> onboarding completed -> upgrade prompt clicked -> subscription started."""
    return ops.product_funnel(_events(spark, tables_dir))


def sessionize_events(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per person, opened by 'Session Started' or a gap of over 30 minutes."""
    return ops.sessionize(_events(spark, tables_dir), gap_minutes)


def feature_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active people overall and per feature, with each feature's share."""
    return ops.feature_adoption(_events(spark, tables_dir))


def feature_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses, error rate, median and p95 load time per feature category."""
    return ops.feature_health(_events(spark, tables_dir))


def approx_feature_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 load time per feature category."""
    return ops.approx_feature_latency_quantiles(_events(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily active people over the full event history."""
    return ops.approx_daily_active_users(_events(spark, tables_dir))


def approx_people_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct product users per account domain."""
    return ops.approx_people_per_account(_events(spark, tables_dir))


def activation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Onboarding, activation and time to first report per weekly signup cohort."""
    return ops.activation_metrics(_events(spark, tables_dir))


def trial_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial-to-paid and upgrade-prompt rates per weekly signup cohort."""
    return ops.trial_conversion(_events(spark, tables_dir))


def stage_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from first MQL signal to the next sales-qualified signal, per person."""
    return ops.stage_velocity(_events(spark, tables_dir))


def latest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value of every profile property per person, written as the profile table."""
    store = TableStore.for_run(spark, "latest_profiles")
    return store.write_version("profiles", ops.latest_profiles(_events(spark, tables_dir)))
