"""Churn-analysis jobs: reasons, segment rates and churn timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import churn as ops
from churnlens.sources.tables import load_table


def churn_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per reason code and share of all events."""
    return ops.churn_reasons(load_table(spark, base_dir, "churn_events"))


def churn_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account churn rate by plan tier."""
    return ops.churn_by_plan(load_table(spark, base_dir, "accounts"))


def churn_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account churn rate by country."""
    return ops.churn_by_country(load_table(spark, base_dir, "accounts"))


def churn_by_referral(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account churn rate by referral source."""
    return ops.churn_by_referral(load_table(spark, base_dir, "accounts"))


def churn_rate_all_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate for all three segment columns from one scan."""
    return ops.churn_rate_all_dimensions(load_table(spark, base_dir, "accounts"))


def churn_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn for every plan/country/referral combination and subtotal."""
    return ops.churn_cube(load_table(spark, base_dir, "accounts"))


def monthly_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn events per calendar month."""
    return ops.monthly_churn(load_table(spark, base_dir, "churn_events"))


def monthly_churn_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn events per month and reason."""
    return ops.monthly_churn_by_reason(load_table(spark, base_dir, "churn_events"))


def monthly_churn_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn events per month and the account's plan tier."""
    return ops.monthly_churn_by_plan(
        load_table(spark, base_dir, "churn_events"), load_table(spark, base_dir, "accounts")
    )


def _days(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.days_to_churn(load_table(spark, base_dir, "churn_events"), load_table(spark, base_dir, "accounts"))


def _day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.days_to_churn_counts(
        load_table(spark, base_dir, "churn_events"), load_table(spark, base_dir, "accounts")
    )


def days_to_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from signup to each churn event."""
    return _days(spark, base_dir)


def days_to_churn_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty-bin histogram of days to churn."""
    return ops.days_to_churn_histogram(_day_counts(spark, base_dir))


def median_days_to_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of days to churn."""
    return ops.median_days_to_churn(_day_counts(spark, base_dir))


def days_to_churn_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quantiles of days to churn."""
    return ops.days_to_churn_quantiles(_day_counts(spark, base_dir))


def approx_median_days_to_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based median of days to churn."""
    return ops.approx_median_days_to_churn(_days(spark, base_dir))


def approx_days_to_churn_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based quantiles of days to churn."""
    return ops.approx_days_to_churn_quantiles(_days(spark, base_dir))


def reasons_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn events per account plan and reason."""
    return ops.reasons_by_plan(load_table(spark, base_dir, "churn_events"), load_table(spark, base_dir, "accounts"))


def reasons_by_plan_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan-by-reason matrix of churn events for the heat map."""
    return ops.reasons_by_plan_matrix(reasons_by_plan(spark, base_dir))


def reactivation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of churn events followed by a reactivation, per plan and reason."""
    return ops.reactivation_rate(load_table(spark, base_dir, "churn_events"), load_table(spark, base_dir, "accounts"))


def refund_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refunds paid on churn per month and reason."""
    return ops.refund_impact(load_table(spark, base_dir, "churn_events"))
