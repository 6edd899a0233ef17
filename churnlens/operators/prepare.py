"""Derived columns the analyses share: filled end dates, durations, signup
cohorts and status labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens import AS_OF
from churnlens.functions.columns import duration_days, month_label, month_start
from churnlens.functions.columns import status_label as status_column


def fill_end_date(subscriptions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Add ``end_date_filled``: the end date, or ``as_of`` for open
    subscriptions.  Later end dates are kept as they are."""
    return subscriptions.withColumn("end_date_filled", F.coalesce(F.col("end_date"), F.lit(as_of).cast("date")))


def subscription_duration(subscriptions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Add ``end_date_filled`` and ``duration_days``: whole days from start to
    the filled end, 0 for reversed spans, NULL when the start is NULL."""
    filled = subscriptions if "end_date_filled" in subscriptions.columns else fill_end_date(subscriptions, as_of)
    return filled.withColumn("duration_days", duration_days("start_date", "end_date_filled"))


def signup_cohort(accounts: DataFrame) -> DataFrame:
    """Add ``cohort_month`` (first day of the signup month) and
    ``cohort_str`` (the same month as ``yyyy-MM``)."""
    return accounts.withColumn("cohort_month", month_start("signup_date")).withColumn(
        "cohort_str", month_label("cohort_month")
    )


def status_label(df: DataFrame, flag: str = "churn_flag", name: str = "status") -> DataFrame:
    """Add a ``status`` column: Churned for a true flag, Active for false,
    NULL for NULL."""
    return df.withColumn(name, status_column(flag))
