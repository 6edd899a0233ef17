"""Cohort jobs: sizes, churned counts, retention, trends and targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import cohorts as ops
from churnlens.sources.tables import load_table


def _accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "accounts")


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "churn_events")


def cohort_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """New accounts per signup month."""
    return ops.cohort_sizes(_accounts(spark, base_dir))


def events_by_churn_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events left-matched to accounts, counted by churn month."""
    return ops.events_by_churn_month(_events(spark, base_dir), _accounts(spark, base_dir))


def cohort_churned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churned count per cohort, weighting flagged accounts by their events."""
    return ops.cohort_churned(_accounts(spark, base_dir), _events(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention per cohort counting event rows of flagged accounts."""
    return ops.cohort_retention(_accounts(spark, base_dir), _events(spark, base_dir), "rows")


def cohort_retention_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention per cohort counting each flagged account once."""
    return ops.cohort_retention_accounts(_accounts(spark, base_dir))


def recent_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last eighteen cohort rows of the retention table."""
    return ops.recent_cohorts(cohort_retention(spark, base_dir))


def cohort_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form series behind the two cohort charts."""
    cohorts = cohort_retention(spark, base_dir)
    return ops.cohort_series(cohorts, ops.recent_cohorts(cohorts))


def cohort_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cohort table as displayed."""
    return ops.cohort_detail(cohort_retention(spark, base_dir))


def target_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall churn and cohort retention against their targets."""
    return ops.target_checks(_accounts(spark, base_dir), cohort_retention(spark, base_dir))


def cohort_activity_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with an active subscription per cohort and month since signup."""
    return ops.cohort_activity_matrix(_accounts(spark, base_dir), load_table(spark, base_dir, "subscriptions"))
