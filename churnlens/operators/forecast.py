"""Early warning: which customers churn within the next 30 days, foretold on the
first of each month from what was known by then.

Every signal of a day D comes from rows recorded before D: usage logged, tickets
submitted, scores of tickets closed, churn events and ended subscriptions.  No
churn flag is read.  The model learns from earlier months only, whose outcomes
were complete before the first day it is used on.

The usage log is read once for all days: it is reduced to one row per
subscription, feature, month of use and month of recording, and each such row
then counts for the three following days that could know of it.

Rows are sent to their account's partition before they are repeated for each
day, so neither the shuffles nor the tasks before them hold the repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens import AS_OF
from churnlens.functions.columns import flag_count, month_start
from churnlens.functions.partitions import spread
from churnlens.sources.workspace import job_dir

HORIZON = 30
"""Days, the first of the month included, in which a churn event counts."""

KEYS = ("account_id", "snapshot_date", "churned")
"""Columns of :func:`monthly_signals` that are not signals."""


@dataclass(frozen=True)
class Forecast:
    """Risks per account and day, and the ROC AUC over the days whose outcome
    is known (None where it can't be told)."""

    scores: DataFrame
    auc: float | None


def _with_next_months(rows: DataFrame, months: int = 3) -> DataFrame:
    """Each row once for every first of the ``months`` months after its
    ``month``, named ``snapshot_date``."""
    return rows.withColumn("ahead", F.explode(F.lit(list(range(1, months + 1))))).withColumn(
        "snapshot_date", F.add_months("month", F.col("ahead"))
    )


def _subscription_signals(subscriptions: DataFrame, first: str, last: str) -> DataFrame:
    """Accounts with a subscription active on a day, and what was known of
    their subscriptions.  One that ends on the day or later counts as open."""
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    day = F.col("snapshot_date")
    spans = subscriptions.select("account_id", "start_date", "end_date", F.col("mrr_amount").cast("double").alias("mrr"))
    started = (
        spread(spans, "account_id")
        .withColumn("snapshot_date", F.explode(days))
        .filter(F.col("start_date") <= day)
    )
    known = F.col("start_date") < day
    open_ = known & (F.col("end_date").isNull() | (F.col("end_date") >= day))
    return (
        started.groupBy("account_id", "snapshot_date").agg(
            F.count_if(F.col("end_date").isNull() | (F.col("end_date") > day)).alias("active"),
            F.count_if(open_).alias("open_subscriptions"),
            F.count_if(known & (F.col("end_date") < day)).alias("ended_subscriptions"),
            F.sum(F.when(open_, F.col("mrr"))).alias("mrr"),
            F.max(F.when(open_, F.datediff(day, "start_date"))).alias("oldest_days"),
            F.min(F.when(known, F.datediff(day, "start_date"))).alias("newest_days"),
        )
        .filter("active > 0").drop("active")
    )


def _usage_signals(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Use in the month before a day and the two before that, and features
    given up or newly taken up between them."""
    last_month = F.col("ahead") == 1
    month = ["subscription_id", "feature_name", "month", "logged"]
    logged = usage.select(
        "usage_id", "subscription_id", "feature_name", "usage_count", "error_count",
        month_start("usage_date").alias("month"), month_start("logged_at").alias("logged"),
    )
    by_month = (
        spread(logged, *month)  # copies meet here, so removing them and adding up share one shuffle
        .distinct()
        .groupBy(*month)
        .agg(F.sum("usage_count").alias("uses"), F.sum("error_count").alias("errors"))
        .join(subscriptions.select("subscription_id", "account_id"), "subscription_id")
        .drop("subscription_id")
    )
    by_feature = (
        _with_next_months(spread(by_month, "account_id")).filter(F.col("snapshot_date") > F.col("logged"))
        .groupBy("account_id", "snapshot_date", "feature_name")
        .agg(
            F.coalesce(F.sum(F.when(last_month, F.col("uses"))), F.lit(0)).alias("recent"),
            F.coalesce(F.sum(F.when(~last_month, F.col("uses"))), F.lit(0)).alias("earlier"),
            F.sum("errors").alias("errors"),
        )
    )
    return by_feature.groupBy("account_id", "snapshot_date").agg(
        F.sum("recent").alias("recent_uses"),
        F.sum("earlier").alias("earlier_uses"),
        F.sum("errors").alias("errors"),
        F.count_if((F.col("recent") == 0) & (F.col("earlier") > 0)).alias("features_dropped"),
        F.count_if((F.col("recent") > 0) & (F.col("earlier") == 0)).alias("features_added"),
    )


def _ticket_signals(tickets: DataFrame) -> DataFrame:
    """Tickets of the three months before a day; a score counts once its
    ticket is closed."""
    closed = month_start("closed_at") < F.col("snapshot_date")
    submitted = tickets.select(
        "account_id", "closed_at", "satisfaction_score", "escalation_flag", month_start("submitted_at").alias("month")
    )
    return (
        _with_next_months(spread(submitted, "account_id"))
        .groupBy("account_id", "snapshot_date").agg(
            F.count("*").alias("tickets"),
            flag_count("escalation_flag").alias("escalations"),
            F.avg(F.when(closed, F.col("satisfaction_score"))).alias("satisfaction"),
            F.count_if(~F.coalesce(closed, F.lit(False))).alias("open_tickets"),
        )
    )


def monthly_signals(
    accounts: DataFrame, subscriptions: DataFrame, events: DataFrame, usage: DataFrame, tickets: DataFrame,
    first: str, last: str, as_of: str = AS_OF,
) -> DataFrame:
    """One row per account and first of a month from ``first`` to ``last`` with
    an active subscription: ``account_id, snapshot_date, churned`` (NULL where
    the outcome lies beyond ``as_of``) and numeric signals, none of them NULL."""
    day = F.col("snapshot_date")
    base = accounts.select("account_id", "signup_date", F.col("is_trial").cast("double").alias("trial"))
    churned_on = spread(events.select("account_id", "churn_date"), "account_id")
    churn_dates = churned_on.groupBy("account_id").agg(F.collect_set("churn_date").alias("dates"))
    rows = (
        _subscription_signals(subscriptions, first, last)
        .join(_usage_signals(usage, subscriptions), ["account_id", "snapshot_date"], "left")
        .join(_ticket_signals(tickets), ["account_id", "snapshot_date"], "left")
        .join(base, "account_id")
        .join(churn_dates, "account_id", "left")
    )
    dates = F.coalesce("dates", F.array().cast("array<date>"))
    past = F.filter(dates, lambda date: date < day)
    churned = F.exists(dates, lambda date: date.between(day, F.date_add(day, HORIZON - 1)))
    signals = {
        name: F.log1p(F.coalesce(F.col(name).cast("double"), F.lit(0.0)))
        for name in (
            "open_subscriptions", "ended_subscriptions", "mrr", "oldest_days", "newest_days", "recent_uses", "earlier_uses",
            "errors", "features_dropped", "features_added", "tickets", "escalations", "open_tickets",
        )
    }
    recent, earlier = F.coalesce("recent_uses", F.lit(0)), F.coalesce("earlier_uses", F.lit(0)) / 2
    signals |= {
        "use_change": (recent - earlier) / (recent + earlier + 1),
        "satisfaction": F.coalesce("satisfaction", F.lit(0.0)),
        "unscored": F.col("satisfaction").isNull().cast("double"),
        "trial": F.coalesce("trial", F.lit(0.0)),
        "tenure": F.log1p(F.greatest(F.datediff(day, "signup_date"), F.lit(0)).cast("double")),
        "past_churns": F.log1p(F.size(past).cast("double")),
        "lately_churned": F.exists(past, lambda date: date >= F.date_sub(day, 90)).cast("double"),
    }
    return rows.select(
        "account_id", "snapshot_date",
        F.when(F.date_add(day, HORIZON - 1) < F.lit(as_of).cast("date"), churned).alias("churned"),
        *[expression.alias(name) for name, expression in signals.items()],
    )


def churn_forecast(signals: DataFrame, first_used: str = "2024-07-01", reg_param: float = 0.001) -> Forecast:
    """Learn from the days whose outcome was complete before ``first_used`` and
    score the days from then on: ``account_id, snapshot_date, churned,
    churn_risk``.  The risk is NULL where there is nothing to learn from."""
    spark = signals.sparkSession
    folder = job_dir(spark, "churn_forecast")
    signals.write.parquet(f"{folder}/signals")  # training reads them many times
    signals = spark.read.parquet(f"{folder}/signals")
    start = F.lit(first_used).cast("date")
    past = signals.filter(F.date_add("snapshot_date", HORIZON - 1) < start).withColumn("label", F.col("churned").cast("double"))
    later = signals.filter(F.col("snapshot_date") >= start)
    if past.select("label").distinct().count() < 2:
        return Forecast(later.select(*KEYS, F.lit(None).cast("double").alias("churn_risk")), None)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[c for c in signals.columns if c not in KEYS], outputCol="features"),
        LogisticRegression(regParam=reg_param, maxIter=100),
    ]).fit(past)
    scores = model.transform(later).select(*KEYS, vector_to_array("probability")[1].alias("churn_risk"))
    known = scores.filter("churned IS NOT NULL").withColumn("label", F.col("churned").cast("double"))
    if known.select("label").distinct().count() < 2:
        return Forecast(scores, None)
    return Forecast(scores, BinaryClassificationEvaluator(rawPredictionCol="churn_risk").evaluate(known))


def forecast_quality(forecast: Forecast) -> DataFrame:
    """Customers, churned customers and expected churns per day, and the ROC
    AUC over all days whose outcome is known."""
    return forecast.scores.filter("churned IS NOT NULL").groupBy("snapshot_date").agg(
        F.count("*").alias("customers"), F.count_if("churned").alias("churned"), F.sum("churn_risk").alias("expected"),
        F.lit(forecast.auc).cast("double").alias("roc_auc"),
    )
