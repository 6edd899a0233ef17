"""Kaplan-Meier survival of subscriptions over their duration in days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens import AS_OF
from churnlens.operators.revenue import _with_duration


def subscription_survival_curve(subscriptions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Survival by duration: churned subscriptions are events at their
    duration, the others are censored there.

    Rows are reduced to event and censoring counts per distinct duration
    (bounded by the span of dates) before anything is ordered; the risk set
    and the product-limit estimate are running aggregates over that small
    table.
    """
    subs = _with_duration(subscriptions, as_of).filter(
        F.col("duration_days").isNotNull() & F.col("churn_flag").isNotNull()
    )
    per_t = subs.groupBy("duration_days").agg(
        F.count_if(F.col("churn_flag")).alias("churned"),
        F.count_if(~F.col("churn_flag")).alias("censored"),
    )
    later = Window.orderBy(F.desc("duration_days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_risk = per_t.withColumn(
        "at_risk", F.sum(F.col("churned") + F.col("censored")).over(later).cast("long")
    )
    events = with_risk.filter(F.col("churned") > 0)
    upto = Window.orderBy("duration_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = F.lit(1.0) - F.col("churned").cast("double") / F.col("at_risk").cast("double")
    return events.select(
        F.col("duration_days").cast("long"),
        "at_risk",
        F.col("churned").cast("long"),
        F.col("censored").cast("long"),
        F.product(factor).over(upto).alias("survival"),
    ).orderBy("duration_days")
