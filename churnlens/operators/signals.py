"""Feature-usage and support-ticket signals compared with churn.

The usage log is the largest table and one subscription may hold a large
share of its rows.  Every operator here first aggregates the log by
subscription (and whatever other key it needs) -- Spark does this map-side,
before the shuffle -- and only then joins the much smaller result to
subscriptions, so a hot subscription never lands in one task as raw rows.
Tickets are treated the same way per account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import month_start, status_label
from churnlens.functions.rounding import round_half_up


def usage_by_subscription(usage: DataFrame) -> DataFrame:
    """Per subscription id in the log: summed uses, exact number of distinct
    non-NULL feature names and summed errors.  Ids absent from subscriptions
    and a NULL id keep their own rows."""
    return usage.groupBy("subscription_id").agg(
        F.sum("usage_count").alias("total_usage"),
        F.count_distinct("feature_name").alias("unique_features"),
        F.sum("error_count").alias("errors"),
    )


def approx_unique_features(usage: DataFrame, rsd: float = 0.02) -> DataFrame:
    """As ``usage_by_subscription`` with the distinct feature count taken from
    a HyperLogLog++ sketch (relative standard deviation ``rsd``), which
    needs one shuffle instead of two.  The sketch buffer is per group, so
    the precision is kept moderate: at 0.02 a group holds about 3 KB and
    small counts are still exact to within one."""
    return usage.groupBy("subscription_id").agg(
        F.sum("usage_count").alias("total_usage"),
        F.approx_count_distinct("feature_name", rsd).cast("long").alias("unique_features_approx"),
        F.sum("error_count").alias("errors"),
    )


def approx_feature_reach(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per feature name: estimated distinct subscriptions using it (sketch)
    and the exact number of usage rows."""
    return usage.groupBy("feature_name").agg(
        F.approx_count_distinct("subscription_id", rsd).cast("long").alias("subscriptions_approx"),
        F.count(F.lit(1)).alias("usage_rows"),
    )


def feature_vs_churn(subscriptions: DataFrame, usage: DataFrame) -> DataFrame:
    """Mean per-subscription usage, distinct features and errors per
    subscription churn flag, one place, halves away from zero.

    Subscriptions without usage are skipped by the means (not counted as
    0); a flag whose subscriptions have no usage gets NULLs.
    """
    per_sub = usage_by_subscription(usage)
    return (
        subscriptions.select("subscription_id", "churn_flag")
        .join(per_sub, "subscription_id", "left")
        .groupBy("churn_flag")
        .agg(
            round_half_up(F.avg("total_usage"), 1).alias("avg_usage"),
            round_half_up(F.avg("unique_features"), 1).alias("avg_features"),
            round_half_up(F.avg("errors"), 1).alias("avg_errors"),
        )
        .orderBy(F.asc_nulls_last("churn_flag"))
    )


def _usage_on_churned(usage: DataFrame, subscriptions: DataFrame, *sub_cols: str) -> DataFrame:
    """Usage summed per (subscription, feature) and matched to churned
    subscriptions.  The log is aggregated before the join."""
    per_pair = (
        usage.filter(F.col("feature_name").isNotNull())
        .groupBy("subscription_id", "feature_name")
        .agg(F.sum("usage_count").alias("usage_count"))
    )
    churned = subscriptions.filter(F.col("churn_flag").eqNullSafe(True)).select("subscription_id", *sub_cols)
    return per_pair.join(churned, "subscription_id")


def top_churn_features(usage: DataFrame, subscriptions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` features with the most uses on churned subscriptions, at
    any date; ties go to the smaller name.  The limit is the feature."""
    totals = (
        _usage_on_churned(usage, subscriptions)
        .groupBy("feature_name")
        .agg(F.sum("usage_count").alias("usage_count"))
    )
    return totals.orderBy(F.desc_nulls_last("usage_count"), F.asc("feature_name")).limit(k)


def top_churn_features_by_plan(usage: DataFrame, subscriptions: DataFrame, k: int = 10) -> DataFrame:
    """Per subscription plan tier, the ``k`` most used features on churned
    subscriptions, ranked 1..k."""
    totals = (
        _usage_on_churned(usage, subscriptions, "plan_tier")
        .groupBy("plan_tier", "feature_name")
        .agg(F.sum("usage_count").alias("usage_count"))
    )
    # One row per (plan, feature): the window partitions are bounded by the
    # number of distinct features.
    w = Window.partitionBy("plan_tier").orderBy(F.desc_nulls_last("usage_count"), F.asc("feature_name"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("plan_tier", "feature_name", F.col("rank").cast("int"), "usage_count")
        .orderBy(F.asc_nulls_last("plan_tier"), "rank")
    )


def feature_adoption(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Share of churned and of active subscriptions that used each feature.

    Only subscriptions with a known flag take part; the denominator counts
    every subscription row of the flag, with or without usage.
    """
    subs = subscriptions.filter(F.col("churn_flag").isNotNull()).select("subscription_id", "churn_flag")
    pairs = (
        usage.filter(F.col("feature_name").isNotNull())
        .select("subscription_id", "feature_name")
        .distinct()
    )
    using = (
        pairs.join(subs, "subscription_id")
        .groupBy("feature_name", "churn_flag")
        # Pairs are distinct and subscription ids unique in subscriptions.
        .agg(F.count(F.lit(1)).alias("subscriptions_using"))
    )
    # At most two rows, one per flag value: a bounded broadcast.
    sizes = subs.groupBy("churn_flag").agg(F.count(F.lit(1)).alias("flag_subscriptions"))
    return (
        using.join(F.broadcast(sizes), "churn_flag")
        .select(
            "feature_name",
            "churn_flag",
            "subscriptions_using",
            round_half_up(F.col("subscriptions_using") * 100.0 / F.col("flag_subscriptions"), 1).alias(
                "adoption_pct"
            ),
        )
        .orderBy("feature_name", "churn_flag")
    )


def usage_monthly_by_status(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Monthly uses, errors and active subscriptions per subscription flag;
    usage rows with no matching subscription are dropped."""
    per_sub_month = usage.groupBy("subscription_id", month_start("usage_date").alias("month")).agg(
        F.sum("usage_count").alias("usage_count"), F.sum("error_count").alias("error_count")
    )
    flags = subscriptions.select("subscription_id", "churn_flag")
    return (
        per_sub_month.join(flags, "subscription_id")
        .groupBy("month", "churn_flag")
        .agg(
            F.sum("usage_count").alias("total_usage"),
            F.sum("error_count").alias("total_errors"),
            # One row per subscription and month reaches this aggregate.
            F.count(F.lit(1)).alias("active_subscriptions"),
        )
        .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("churn_flag"))
    )


def tickets_by_account(tickets: DataFrame) -> DataFrame:
    """Per account id in the tickets: ticket rows, mean non-NULL score and
    escalations (NULL flags count 0; NULL when every flag is NULL)."""
    return tickets.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.avg("satisfaction_score").alias("avg_sat"),
        F.sum(F.col("escalation_flag").cast("long")).alias("escalations"),
    )


def _support_means() -> list:
    return [
        round_half_up(F.avg("ticket_count"), 2).alias("avg_tickets"),
        round_half_up(F.avg("avg_sat"), 2).alias("avg_satisfaction"),
        round_half_up(F.avg("escalations"), 3).alias("avg_escalations"),
    ]


def support_vs_churn(accounts: DataFrame, tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean tickets (2 places), mean per-account satisfaction (2 places) and
    mean escalations (3 places) per account churn flag, optionally split by
    more account columns ``by``.

    Accounts without tickets are skipped by the means, and satisfaction
    weighs each account equally, not each ticket.
    """
    keys = [*by, "churn_flag"]
    return (
        accounts.select("account_id", *keys)
        .join(tickets_by_account(tickets), "account_id", "left")
        .groupBy(*keys)
        .agg(*_support_means())
        .orderBy(*[F.asc_nulls_last(k) for k in keys])
    )


def support_vs_churn_by_plan(accounts: DataFrame, tickets: DataFrame) -> DataFrame:
    """The support comparison split by account plan tier."""
    return support_vs_churn(accounts, tickets, by=("plan_tier",))


def satisfaction_scores(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Scored tickets with the owning account's flag and status; unmatched
    and unscored tickets are dropped."""
    flags = accounts.select("account_id", "churn_flag")
    return (
        tickets.filter(F.col("satisfaction_score").isNotNull()).join(flags, "account_id")
        .select(*[F.col(c) for c in tickets.columns], "churn_flag", status_label("churn_flag").alias("status"))
    )


def satisfaction_histogram(scores: DataFrame, width: float = 0.5) -> DataFrame:
    """Score histogram per status on shared bins of ``width``:
    ``bin_start = floor(score / width) * width``."""
    w = float(width)
    return (
        scores.groupBy("status", (F.floor(F.col("satisfaction_score") / w) * w).cast("double").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_last("status"), "bin_start")
    )


def satisfaction_histogram_by_account(tickets: DataFrame, accounts: DataFrame, width: float = 0.5) -> DataFrame:
    """The satisfaction histogram computed without materialising the scored
    ticket rows: tickets are counted per (account, bin) first, so an
    account holding many tickets meets the join as a few rows, and the
    counts are summed per status and bin after it."""
    w = float(width)
    per_account = (
        tickets.filter(F.col("satisfaction_score").isNotNull())
        .groupBy("account_id", (F.floor(F.col("satisfaction_score") / w) * w).cast("double").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    flags = accounts.select("account_id", "churn_flag")
    return (
        per_account.join(flags, "account_id")
        .groupBy(status_label("churn_flag").alias("status"), "bin_start")
        .agg(F.sum("n").alias("count"))
        .orderBy(F.asc_nulls_last("status"), "bin_start")
    )


def status_metrics(summary: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """A per-flag comparison in long form: one row per status and metric.
    The NULL-flag row is dropped."""
    return (
        summary.filter(F.col("churn_flag").isNotNull())
        .select(status_label("churn_flag").alias("status"), *[F.col(m).cast("double") for m in metrics])
        .unpivot(["status"], list(metrics), "metric", "value")
    )


FEATURE_METRICS = ("avg_usage", "avg_features", "avg_errors")
SUPPORT_METRICS = ("avg_tickets", "avg_satisfaction", "avg_escalations")


def feature_status_metrics(subscriptions: DataFrame, usage: DataFrame) -> DataFrame:
    """The feature comparison as status, metric, value rows."""
    return status_metrics(feature_vs_churn(subscriptions, usage), FEATURE_METRICS)


def support_status_metrics(accounts: DataFrame, tickets: DataFrame) -> DataFrame:
    """The support comparison as status, metric, value rows."""
    return status_metrics(support_vs_churn(accounts, tickets), SUPPORT_METRICS)
