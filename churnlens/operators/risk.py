"""Churn-risk scoring learned from the account churn flag.

Signals per account come from its subscriptions (recurring revenue, plan,
duration, plan changes), its usage (uses, errors, distinct features and the
change of use between the last two quarters of the books), its tickets
(count, satisfaction, escalations, response times) and its own columns.
Churn events and every churn flag are left out of the signals; the account
flag is only the label.

Every signal is a grouped aggregate computed on the executors; the model is
Spark ML's logistic regression, trained with distributed tree aggregation,
and scoring is a plain ``transform`` over all accounts.  Accounts are held
out for evaluation by a hash of their id, so the split is the same on every
run and on any partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens import AS_OF
from churnlens.functions.columns import duration_days
from churnlens.sources.workspace import shared_dir

PLAN_TIERS = ("Basic", "Pro", "Enterprise")
"""Plan tiers encoded as indicator signals."""

REFERRAL_SOURCES = ("organic", "ads", "partner", "event", "other")
"""Referral sources encoded as indicator signals."""


@dataclass(frozen=True)
class RiskModel:
    """Scores of every account and the held-out quality of the model."""

    scores: DataFrame
    auc: float
    train_accounts: int
    test_accounts: int


def account_signals(
    accounts: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    as_of: str = AS_OF,
) -> DataFrame:
    """One row per account id with numeric signals; missing activity is 0
    with an indicator column."""
    day0 = F.lit(as_of).cast("date")
    subs = subscriptions.select(
        "subscription_id",
        "account_id",
        "mrr_amount",
        "upgrade_flag",
        "downgrade_flag",
        "auto_renew_flag",
        "is_trial",
        "end_date",
        duration_days("start_date", F.coalesce("end_date", day0)).alias("duration_days"),
    )
    per_sub = subs.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_subscriptions"),
        F.sum(F.col("mrr_amount").cast("double")).alias("total_mrr"),
        F.avg(F.col("mrr_amount").cast("double")).alias("avg_mrr"),
        F.avg("duration_days").alias("avg_duration"),
        F.max("duration_days").alias("max_duration"),
        F.count_if(F.col("upgrade_flag").eqNullSafe(True)).alias("upgrades"),
        F.count_if(F.col("downgrade_flag").eqNullSafe(True)).alias("downgrades"),
        F.avg(F.col("auto_renew_flag").cast("double")).alias("auto_renew_share"),
        F.count_if(F.col("end_date").isNull() | (F.col("end_date") > day0)).alias("open_subscriptions"),
    )
    # Usage is reduced per subscription before it meets the subscriptions.
    recent_from = F.date_sub(day0, 91)
    prior_from = F.date_sub(day0, 182)
    per_usage_sub = usage.groupBy("subscription_id").agg(
        F.sum("usage_count").alias("uses"),
        F.sum("error_count").alias("errs"),
        F.sum(F.when(F.col("usage_date") >= recent_from, F.col("usage_count"))).alias("recent_uses"),
        F.sum(
            F.when((F.col("usage_date") >= prior_from) & (F.col("usage_date") < recent_from), F.col("usage_count"))
        ).alias("prior_uses"),
        F.count_distinct("feature_name").alias("features"),
    )
    per_usage = (
        per_usage_sub.join(subs.select("subscription_id", "account_id"), "subscription_id")
        .groupBy("account_id")
        .agg(
            F.sum("uses").alias("uses"),
            F.sum("errs").alias("errors"),
            F.sum("recent_uses").alias("recent_uses"),
            F.sum("prior_uses").alias("prior_uses"),
            F.max("features").alias("max_features"),
        )
    )
    per_ticket = tickets.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
        F.count_if(F.col("escalation_flag").eqNullSafe(True)).alias("escalations"),
        F.avg("resolution_time_hours").alias("avg_resolution_hours"),
        F.avg("first_response_time_minutes").alias("avg_first_response"),
    )
    base = accounts.select(
        "account_id",
        "churn_flag",
        F.col("seats").cast("double").alias("seats"),
        F.col("is_trial").cast("double").alias("trial"),
        F.datediff(day0, "signup_date").cast("double").alias("tenure_days"),
        *[(F.col("plan_tier") == p).cast("double").alias(f"plan_{p.lower()}") for p in PLAN_TIERS],
        *[(F.col("referral_source") == r).cast("double").alias(f"ref_{r}") for r in REFERRAL_SOURCES],
    )
    joined = base.join(per_sub, "account_id", "left").join(per_usage, "account_id", "left").join(
        per_ticket, "account_id", "left"
    )
    derived = joined.select(
        "*",
        F.col("uses").isNotNull().cast("double").alias("has_usage"),
        F.col("tickets").isNotNull().cast("double").alias("has_tickets"),
        F.col("avg_satisfaction").isNull().cast("double").alias("unscored"),
        F.try_divide(F.col("errors").cast("double"), F.col("uses").cast("double")).alias("error_rate"),
        F.try_divide(
            F.coalesce("recent_uses", F.lit(0)).cast("double") - F.coalesce("prior_uses", F.lit(0)).cast("double"),
            F.coalesce("prior_uses", F.lit(0)).cast("double") + F.lit(1.0),
        ).alias("usage_trend"),
        F.try_divide(F.col("escalations").cast("double"), F.col("tickets").cast("double")).alias("escalation_rate"),
    )
    numeric = [c for c in derived.columns if c not in ("account_id", "churn_flag")]
    return derived.select(
        "account_id",
        "churn_flag",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
    )


def holdout_flag(account_id: str = "account_id", folds: int = 5, seed: int = 17):
    """True for the accounts held out for evaluation: one fold in ``folds``
    by a hash of the id."""
    return F.pmod(F.xxhash64(F.col(account_id), F.lit(seed)), F.lit(folds)) == 0


def train_churn_risk(signals: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> RiskModel:
    """Fit the model on flagged accounts outside the hold-out, report the
    hold-out ROC AUC and score every account."""
    features = [c for c in signals.columns if c not in ("account_id", "churn_flag")]
    # Training reads the signals many times: write them once to the shared
    # checkpoint folder, which also cuts their lineage.
    shared_dir(signals.sparkSession)
    signals = signals.checkpoint(eager=True)
    labelled = signals.filter(F.col("churn_flag").isNotNull()).withColumn(
        "label", F.col("churn_flag").cast("double")
    )
    held = holdout_flag()
    train = labelled.filter(~held)
    test = labelled.filter(held)
    sizes = labelled.agg(F.count_if(~held).alias("train"), F.count_if(held).alias("test")).first()
    if not sizes["train"]:
        # Nothing to learn from: every account gets a NULL score.
        scores = signals.select(F.col("account_id").cast("long"), F.lit(None).cast("double").alias("churn_risk"))
        return RiskModel(scores=scores, auc=float("nan"), train_accounts=0, test_accounts=int(sizes["test"]))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter, standardization=True
            ),
        ]
    )
    model = pipeline.fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    auc = float(evaluator.evaluate(model.transform(test))) if sizes["test"] else float("nan")
    scores = model.transform(signals).select(
        F.col("account_id").cast("long"),
        vector_to_array("probability")[1].cast("double").alias("churn_risk"),
    )
    return RiskModel(scores=scores, auc=auc, train_accounts=int(sizes["train"]), test_accounts=int(sizes["test"]))


def risk_by_segment(scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mean churn risk next to the observed churn rate per plan tier and
    referral source, to see whether the model is calibrated by segment.
    Observed rates use the accounts with a known flag."""
    joined = scores.join(accounts.select("account_id", "plan_tier", "referral_source", "churn_flag"), "account_id")
    return (
        joined.groupBy("plan_tier", "referral_source")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.avg("churn_risk").alias("mean_risk"),
            F.avg(F.col("churn_flag").cast("double")).alias("observed_churn_rate"),
        )
        .orderBy(F.asc_nulls_last("plan_tier"), F.asc_nulls_last("referral_source"))
    )


def risk_lift(scores: DataFrame, accounts: DataFrame, buckets: int = 10) -> DataFrame:
    """Observed churn of held-out accounts by risk decile (1 = riskiest),
    and its lift over the held-out churn rate.

    The held-out accounts are the fold of the hashed split the model never
    saw.  Decile edges come from one quantile sketch over their scores (a
    scalar subquery), and each account is placed by counting the edges below
    its score, so no window or sort spans the accounts.
    """
    held = scores.join(accounts.select("account_id", "churn_flag"), "account_id").filter(
        holdout_flag() & F.col("churn_flag").isNotNull() & F.col("churn_risk").isNotNull()
    )
    probs = [i / buckets for i in range(1, buckets)]
    edges = held.agg(
        F.percentile_approx("churn_risk", F.array(*[F.lit(p) for p in probs]), 10000).alias("edges")
    ).scalar()
    placed = held.withColumn("edges", edges)
    below = sum(
        (F.when(F.col("edges")[i] < F.col("churn_risk"), F.lit(1)).otherwise(F.lit(0)) for i in range(len(probs))),
        F.lit(0),
    )
    decile = (F.lit(buckets) - below).cast("int")
    per = placed.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(F.col("churn_flag").cast("long")).alias("churned"),
        F.avg("churn_risk").alias("mean_risk"),
    )
    # The windows span at most ``buckets`` rows.
    everything = Window.partitionBy()
    overall = F.sum("churned").over(everything) / F.sum("accounts").over(everything)
    rate = F.col("churned") / F.col("accounts")
    return per.select(
        "decile",
        "accounts",
        "mean_risk",
        rate.alias("observed_churn_rate"),
        F.try_divide(rate, overall).alias("lift"),
    ).orderBy("decile")
