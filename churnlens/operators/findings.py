"""Headline findings computed from the data rather than written as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINDINGS = ("top_reason", "peak_month", "worst_cohort", "best_referral", "worst_country", "escalation_ratio")


def _best(table: DataFrame, finding: str, subject: Column, value: Column, score: Column) -> DataFrame:
    """One row for ``finding``: the candidate with the smallest ``score``,
    ties to the smallest subject with NULL last; NULL subject and value
    when there is no candidate.

    A global minimum over a struct is a plain aggregate with map-side
    partials, and it still yields one row on empty input.
    """
    best = table.filter(score.isNotNull()).agg(
        F.min(
            F.struct(
                score.alias("score"),
                subject.isNull().alias("subject_missing"),
                subject.alias("subject"),
                value.cast("double").alias("value"),
            )
        ).alias("b")
    )
    return best.select(
        F.lit(finding).alias("finding"),
        F.col("b.subject").cast("string").alias("subject"),
        F.col("b.value").alias("value"),
    )


def key_findings(
    reasons: DataFrame,
    monthly: DataFrame,
    cohorts: DataFrame,
    referral: DataFrame,
    country: DataFrame,
    support: DataFrame,
) -> DataFrame:
    """Six rows ``finding, subject, value``: top reason by count (value its
    share), peak month by events, worst cohort by retention, best referral
    source and worst country by churn rate, and the churned-to-active ratio
    of mean escalations."""
    rows = [
        _best(reasons, "top_reason", F.col("reason_code"), F.col("pct"), -F.col("count")),
        _best(
            monthly,
            "peak_month",
            F.date_format("month", "yyyy-MM"),
            F.col("churn_count"),
            -F.col("churn_count"),
        ),
        _best(cohorts, "worst_cohort", F.col("cohort_str"), F.col("retention_rate"), F.col("retention_rate")),
        _best(referral, "best_referral", F.col("referral_source"), F.col("churn_rate"), F.col("churn_rate")),
        _best(country, "worst_country", F.col("country"), F.col("churn_rate"), -F.col("churn_rate")),
    ]
    flag = F.col("churn_flag")
    ratio = support.agg(
        F.try_divide(
            F.max(F.when(flag.eqNullSafe(True), F.col("avg_escalations"))),
            F.max(F.when(flag.eqNullSafe(False), F.col("avg_escalations"))),
        ).alias("value")
    ).select(
        F.lit("escalation_ratio").alias("finding"),
        F.lit("churned_vs_active").alias("subject"),
        F.col("value").cast("double").alias("value"),
    )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.unionByName(ratio)
