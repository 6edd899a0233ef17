"""Feature-usage and support-ticket jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import signals as ops
from churnlens.sources.tables import load_table


def _usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "feature_usage")


def _subs(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "subscriptions")


def _accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "accounts")


def _tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "support_tickets")


def usage_by_subscription(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uses, distinct features and errors per subscription."""
    return ops.usage_by_subscription(_usage(spark, base_dir))


def approx_unique_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-subscription usage with a sketched distinct feature count."""
    return ops.approx_unique_features(_usage(spark, base_dir))


def approx_feature_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched distinct subscriptions per feature."""
    return ops.approx_feature_reach(_usage(spark, base_dir))


def feature_vs_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage means compared between churned and active subscriptions."""
    return ops.feature_vs_churn(_subs(spark, base_dir), _usage(spark, base_dir))


def feature_status_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The usage comparison in long form."""
    return ops.feature_status_metrics(_subs(spark, base_dir), _usage(spark, base_dir))


def top_churn_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most used features on churned subscriptions."""
    return ops.top_churn_features(_usage(spark, base_dir), _subs(spark, base_dir))


def top_churn_features_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most used features on churned subscriptions per plan tier."""
    return ops.top_churn_features_by_plan(_usage(spark, base_dir), _subs(spark, base_dir))


def feature_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of churned and active subscriptions using each feature."""
    return ops.feature_adoption(_usage(spark, base_dir), _subs(spark, base_dir))


def usage_monthly_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly usage per subscription churn flag."""
    return ops.usage_monthly_by_status(_usage(spark, base_dir), _subs(spark, base_dir))


def tickets_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket count, mean score and escalations per account."""
    return ops.tickets_by_account(_tickets(spark, base_dir))


def support_vs_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support means compared between churned and active accounts."""
    return ops.support_vs_churn(_accounts(spark, base_dir), _tickets(spark, base_dir))


def support_vs_churn_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The support comparison split by plan tier."""
    return ops.support_vs_churn_by_plan(_accounts(spark, base_dir), _tickets(spark, base_dir))


def support_status_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The support comparison in long form."""
    return ops.support_status_metrics(_accounts(spark, base_dir), _tickets(spark, base_dir))


def satisfaction_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored tickets labelled with the account's churn status."""
    return ops.satisfaction_scores(_tickets(spark, base_dir), _accounts(spark, base_dir))


def satisfaction_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-point score histogram per churn status."""
    return ops.satisfaction_histogram_by_account(_tickets(spark, base_dir), _accounts(spark, base_dir))
