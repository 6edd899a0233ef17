"""Product use over time, compared with churn: drop-off before a churn event,
falling use of active accounts, and how signals correlate with churn.

The usage log is cut down before anything joins it: to the dates and
subscriptions that matter, then to one row per subscription or account, day and
feature.  A busy account thereby holds at most one row per day and feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.signals import tickets_by_account, usage_by_subscription


def _counted_once(usage: DataFrame, *columns: str) -> DataFrame:
    """The named columns of the log without re-delivered copies."""
    return usage.select("usage_id", *columns).distinct()


def feature_dropoff(events: DataFrame, subscriptions: DataFrame, usage: DataFrame, weeks: int = 12) -> DataFrame:
    """Use of each feature in each of the ``weeks`` before a churn event:
    ``feature_name, week_before, events_using, usage_count``, zeros included.

    Week w holds the days from 7w to 7w - 6 before the churn date.  A use
    counts once for every event whose weeks hold it.
    """
    churned = (
        events.select("churn_event_id", "account_id", "churn_date").distinct()
        .groupBy("account_id", "churn_date").agg(F.count("*").alias("events"))
    )
    owned = subscriptions.select("subscription_id", "account_id").join(churned.select("account_id").distinct(), "account_id", "left_semi")
    used = usage.filter(F.col("feature_name").isNotNull()).join(owned, "subscription_id", "left_semi")
    days = (
        _counted_once(used, "subscription_id", "usage_date", "feature_name", "usage_count")
        .groupBy("subscription_id", "usage_date", "feature_name").agg(F.sum("usage_count").alias("uses"))
        .join(owned, "subscription_id")
        .groupBy("account_id", "usage_date", "feature_name").agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("uses"))
    )
    before = F.datediff("churn_date", "usage_date")
    by_event_day = (
        days.join(churned, "account_id").filter(before.between(1, 7 * weeks))
        .groupBy("account_id", "churn_date", "events", "feature_name", F.ceil(before / 7).cast("int").alias("week"))
        .agg(F.sum("uses").alias("uses"))
    )

    def total(value: Column, week: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("week") == week, value)), F.lit(0)).cast("long")

    def of_week(week: int) -> Column:
        return F.struct(
            F.lit(week).alias("week_before"),
            total(F.col("events"), week).alias("events_using"),
            total(F.col("uses") * F.col("events"), week).alias("usage_count"),
        )

    by_feature = by_event_day.groupBy("feature_name").agg(F.array(*map(of_week, range(1, weeks + 1))).alias("weeks"))
    return by_feature.select("feature_name", F.inline("weeks"))


def engagement_drops(
    accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame, as_of: str = "2025-01-01", days: int = 30
) -> DataFrame:
    """Accounts not marked as churned that used the product less in the
    ``days`` before ``as_of`` than in as many days before those: ``account_id,
    earlier_usage, recent_usage, drop_pct``."""
    end = F.lit(as_of).cast("date")
    near = F.col("usage_date") >= F.date_sub(end, days)
    lately = usage.filter((F.col("usage_date") >= F.date_sub(end, 2 * days)) & (F.col("usage_date") < end))

    def uses(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("usage_count"))), F.lit(0))

    by_subscription = (
        _counted_once(lately, "subscription_id", "usage_date", "usage_count")
        .groupBy("subscription_id").agg(uses(~near).alias("earlier"), uses(near).alias("recent"))
    )
    by_account = (
        by_subscription.join(subscriptions.select("subscription_id", "account_id"), "subscription_id")
        .groupBy("account_id").agg(F.sum("earlier").alias("earlier_usage"), F.sum("recent").alias("recent_usage"))
        .filter("recent_usage < earlier_usage")
    )
    drop = (F.col("earlier_usage") - F.col("recent_usage")) * F.lit(100.0)
    active = accounts.filter(~F.col("churn_flag").eqNullSafe(True)).select("account_id")
    return active.join(by_account, "account_id").select(
        "account_id", "earlier_usage", "recent_usage", F.try_divide(drop, F.col("earlier_usage").cast("double")).alias("drop_pct")
    )


def _correlations(rows: DataFrame, signals: list[str]) -> DataFrame:
    """``signal, pairs, correlation`` of each signal with ``churn_flag``, from
    one pass over ``rows``."""
    flag = F.col("churn_flag").cast("double")

    def measured(signal: str) -> Column:
        value = F.when(flag.isNotNull(), F.col(signal).cast("double"))
        known = F.when(value.isNotNull(), flag)
        varies = (F.min(value) < F.max(value)) & (F.min(known) < F.max(known))
        together = F.try_divide(F.covar_pop(value, known), F.stddev_pop(value) * F.stddev_pop(known))
        # Rounding may take a perfect correlation just past 1.
        bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together))
        return F.struct(
            F.lit(signal).alias("signal"), F.count(value).alias("pairs"), F.when(varies, bounded).alias("correlation")
        )

    return rows.agg(F.array(*map(measured, signals)).alias("signals")).select(F.inline("signals"))


def churn_signal_correlations(
    accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Pearson correlation of usage signals with the subscription's churn flag
    and of support signals with the account's: ``signal, pairs,
    correlation``, NULL where the signal or the flag never varies."""
    used = usage_by_subscription(usage).join(subscriptions.select("subscription_id", "churn_flag"), "subscription_id")
    asked = tickets_by_account(tickets).join(accounts.select("account_id", "churn_flag"), "account_id")
    return _correlations(used, ["total_usage", "unique_features", "errors"]).unionByName(
        _correlations(asked, ["ticket_count", "avg_sat", "escalations"])
    )
