"""What happened to accounts in the days after an event of theirs: churn after
a support ticket, and use of the product after signup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens import AS_OF
from churnlens.functions.columns import flag_count, month_start


def churn_after_escalation(
    tickets: DataFrame, events: DataFrame, spans: tuple[int, ...] = (30, 60, 90), as_of: str = AS_OF
) -> DataFrame:
    """How many tickets were followed by a churn event within each of the
    ``spans``, escalated or not: ``days, escalated, tickets, churned,
    churn_pct``, always two rows per span.

    A ticket counts where its whole follow-up lies before ``as_of``.  Tickets
    are first reduced to one row per account and day, and the churn dates of an
    account to one list of distinct days, so a busy account stays small.
    """
    by_day = (
        tickets.filter(F.col("escalation_flag").isNotNull())
        .groupBy("account_id", F.col("submitted_at").cast("date").alias("day"), F.col("escalation_flag").alias("escalated"))
        .agg(F.count("*").alias("tickets"))
    )
    churned = events.groupBy("account_id").agg(F.collect_set("churn_date").alias("dates"))
    next_churn = F.array_min(F.filter("dates", lambda date: date > F.col("day")))
    followed = by_day.join(churned, "account_id", "left").select(
        "escalated", "tickets", "day", F.datediff(next_churn, "day").alias("gap")
    )

    def counted(days: int, escalated: bool) -> Column:
        covered = (F.col("escalated") == escalated) & (F.date_add("day", days) < F.lit(as_of).cast("date"))

        def total(when: Column) -> Column:
            return F.coalesce(F.sum(F.when(when, F.col("tickets"))), F.lit(0))

        return F.struct(
            F.lit(days).alias("days"),
            F.lit(escalated).alias("escalated"),
            total(covered).alias("tickets"),
            total(covered & (F.col("gap") <= days)).alias("churned"),
        )

    rows = F.array(*[counted(days, escalated) for days in spans for escalated in (False, True)])
    return followed.agg(rows.alias("rows")).select(F.inline("rows")).withColumn(
        "churn_pct", F.try_divide(F.col("churned") * F.lit(100.0), F.col("tickets").cast("double"))
    )


def cohort_onboarding(
    accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame, tickets: DataFrame, days: int = 30
) -> DataFrame:
    """How each signup month's accounts took up the product in their first
    ``days`` days: accounts that used it, how soon, how many features, and the
    errors and tickets they met.

    The usage log is reduced to one row per subscription, day and feature before
    it meets the accounts.
    """
    signed_up = accounts.filter(F.col("signup_date").isNotNull()).select("account_id", "signup_date")

    def days_in(date: str) -> Column:
        return F.datediff(date, "signup_date")

    owners = subscriptions.select("subscription_id", "account_id").join(signed_up, "account_id")
    first_use = (
        usage.select("usage_id", "subscription_id", "usage_date", "feature_name", "usage_count", "error_count").distinct()
        .groupBy("subscription_id", "usage_date", "feature_name")
        .agg(F.sum("usage_count").alias("uses"), F.sum("error_count").alias("errors"))
        .join(owners, "subscription_id").filter(days_in("usage_date").between(0, days - 1))
        .groupBy("account_id", "feature_name")
        .agg(F.min(days_in("usage_date")).alias("wait"), F.sum("uses").alias("uses"), F.sum("errors").alias("errors"))
        .groupBy("account_id")
        .agg(
            F.min("wait").alias("wait"), F.count("feature_name").alias("features"),
            F.sum("uses").alias("uses"), F.sum("errors").alias("errors"),
        )
    )
    first_tickets = (
        tickets.groupBy("account_id", F.col("submitted_at").cast("date").alias("day"))
        .agg(F.count("*").alias("tickets"), flag_count("escalation_flag").alias("escalations"))
        .join(signed_up, "account_id").filter(days_in("day").between(0, days - 1))
        .groupBy("account_id").agg(F.sum("tickets").alias("tickets"), F.sum("escalations").alias("escalations"))
    )

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).alias(column)

    by_cohort = (
        signed_up.join(first_use, "account_id", "left").join(first_tickets, "account_id", "left")
        .groupBy(month_start("signup_date").alias("cohort_month"))
        .agg(
            F.count("*").alias("accounts"), F.count("wait").alias("activated"),
            F.avg("wait").alias("avg_days_to_first_use"), F.avg("features").alias("avg_features"),
            total("uses"), total("errors"), total("tickets"), total("escalations"),
        )
    )
    return by_cohort.select(
        "cohort_month", "accounts", "activated", (F.col("activated") * F.lit(100.0) / F.col("accounts")).alias("activation_pct"),
        "avg_days_to_first_use", "avg_features", F.col("uses").alias("total_usage"), "errors", "tickets", "escalations",
    )
