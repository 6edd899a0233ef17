"""Customer lifetime value per account and per plan tier.

Realised value is the revenue an account's subscriptions have earned up to
the books' close: each subscription's MRR times the months it ran until
``as_of``.  Expected value adds the account's current MRR times the
expected remaining lifetime of its plan tier, ``1 / monthly churn rate``,
where the monthly rate is the plan's flagged accounts over its account
months of tenure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens import AS_OF

DAYS_PER_MONTH = 365.25 / 12
"""Average month length used to turn day counts into months."""


def lifetime_value(subscriptions: DataFrame, accounts: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per account: tenure, realised revenue, current MRR, the
    plan's monthly churn rate and the expected lifetime value."""
    day0 = F.lit(as_of).cast("date")
    ran_until = F.least(F.coalesce(F.col("end_date"), day0), day0)
    months = F.greatest(F.datediff(ran_until, "start_date"), F.lit(0)) / F.lit(DAYS_PER_MONTH)
    is_open = (F.col("start_date") <= day0) & (F.col("end_date").isNull() | (F.col("end_date") > day0))
    per_account = subscriptions.groupBy("account_id").agg(
        F.sum(F.col("mrr_amount").cast("double") * months).alias("realized_revenue"),
        F.sum(F.when(is_open, F.col("mrr_amount"))).cast("double").alias("current_mrr"),
        F.count(F.lit(1)).alias("subscriptions"),
    )
    tenure = F.greatest(F.datediff(day0, "signup_date"), F.lit(0)) / F.lit(DAYS_PER_MONTH)
    accts = accounts.select("account_id", "plan_tier", "churn_flag", tenure.alias("tenure_months"))
    # One row per plan tier, so it is joined by broadcast.
    plan_rates = accts.groupBy(F.col("plan_tier").alias("rate_plan")).agg(
        F.try_divide(
            F.count_if(F.col("churn_flag").eqNullSafe(True)).cast("double"), F.sum("tenure_months")
        ).alias("plan_monthly_churn_rate")
    )
    remaining = F.try_divide(F.lit(1.0), F.col("plan_monthly_churn_rate"))
    return (
        accts.join(per_account, "account_id", "left")
        .join(F.broadcast(plan_rates), F.col("plan_tier").eqNullSafe(F.col("rate_plan")), "left")
        .select(
            "account_id",
            "plan_tier",
            "churn_flag",
            F.coalesce("subscriptions", F.lit(0)).cast("long").alias("subscriptions"),
            F.col("tenure_months").cast("double"),
            F.coalesce("realized_revenue", F.lit(0.0)).alias("realized_revenue"),
            F.coalesce("current_mrr", F.lit(0.0)).alias("current_mrr"),
            "plan_monthly_churn_rate",
            (
                F.coalesce("realized_revenue", F.lit(0.0))
                + F.when(F.col("churn_flag").eqNullSafe(True), F.lit(0.0)).otherwise(
                    F.coalesce("current_mrr", F.lit(0.0)) * F.coalesce(remaining, F.lit(0.0))
                )
            ).alias("expected_lifetime_value"),
        )
    )


def lifetime_value_by_plan(ltv: DataFrame) -> DataFrame:
    """Mean realised and expected lifetime value per plan tier."""
    return (
        ltv.groupBy("plan_tier")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.avg("realized_revenue").alias("avg_realized_revenue"),
            F.avg("expected_lifetime_value").alias("avg_expected_lifetime_value"),
            F.max("plan_monthly_churn_rate").alias("plan_monthly_churn_rate"),
        )
        .orderBy(F.asc_nulls_last("plan_tier"))
    )
