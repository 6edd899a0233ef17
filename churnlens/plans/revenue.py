"""Revenue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import revenue as ops
from churnlens.operators.survival import subscription_survival_curve as survival
from churnlens.sources.tables import load_table


def _subs(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "subscriptions")


def revenue_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """MRR and lifetime per subscription churn flag."""
    return ops.revenue_by_status(_subs(spark, base_dir))


def revenue_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four revenue cards."""
    return ops.revenue_kpis(revenue_by_status(spark, base_dir))


def mrr_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active and lost revenue shares."""
    return ops.mrr_split(revenue_by_status(spark, base_dir))


def mrr_by_plan_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean MRR by subscription plan and account churn flag."""
    return ops.mrr_by_plan_status(_subs(spark, base_dir), load_table(spark, base_dir, "accounts"))


def monthly_active_mrr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active subscriptions and MRR on each month's first day."""
    return ops.monthly_active_mrr(_subs(spark, base_dir))


def mrr_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly new, expansion, contraction and churned MRR."""
    return ops.mrr_movements(_subs(spark, base_dir))


def subscription_survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kaplan-Meier survival of subscriptions."""
    return survival(_subs(spark, base_dir))


def net_revenue_retention_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue retention of each signup cohort by month."""
    return ops.net_revenue_retention_by_cohort(_subs(spark, base_dir), load_table(spark, base_dir, "accounts"))
