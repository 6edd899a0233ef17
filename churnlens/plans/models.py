"""Account-level models: churn risk, early warning, lifetime value and
escalation alerts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import alerts, forecast, lifetime, risk
from churnlens.sources.tables import last_change, read_tables

log = logging.getLogger(__name__)


_trained: dict[tuple, risk.RiskModel] = {}
_foretold: dict[tuple, forecast.Forecast] = {}


def fit_churn_risk(spark: SparkSession, base_dir: str) -> risk.RiskModel:
    """The risk model of the data set in ``base_dir``.

    All reports of a session share one training, until an export changes.
    """
    key = (spark.sparkContext.applicationId, base_dir, last_change(spark, base_dir))
    if key not in _trained:
        t = read_tables(spark, base_dir)
        signals = risk.account_signals(t.accounts, t.subscriptions, t.feature_usage, t.support_tickets)
        _trained.clear()  # one model at a time
        _trained[key] = risk.train_churn_risk(signals)
    return _trained[key]


def churn_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated churn probability of every account; the held-out ROC AUC
    is logged."""
    model = fit_churn_risk(spark, base_dir)
    log.warning("churn risk: held-out ROC AUC %.4f on %d accounts", model.auc, model.test_accounts)
    return model.scores


def churn_risk_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out quality of the risk model: ROC AUC and the account counts
    used for training and evaluation."""
    model = fit_churn_risk(spark, base_dir)
    rows = [
        ("holdout_roc_auc", float(model.auc)),
        ("train_accounts", float(model.train_accounts)),
        ("test_accounts", float(model.test_accounts)),
    ]
    return spark.createDataFrame(rows, "metric string, value double")


def churn_risk_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean churn risk and observed churn rate per plan and referral source."""
    model = fit_churn_risk(spark, base_dir)
    return risk.risk_by_segment(model.scores, read_tables(spark, base_dir).accounts)


def churn_risk_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed churn of held-out accounts by risk decile, with lift."""
    model = fit_churn_risk(spark, base_dir)
    return risk.risk_lift(model.scores, read_tables(spark, base_dir).accounts)


def fit_early_warning(spark: SparkSession, base_dir: str) -> forecast.Forecast:
    """The forecast over the data set in ``base_dir``; both reports of a
    session share one training, until an export changes."""
    key = (spark.sparkContext.applicationId, base_dir, last_change(spark, base_dir))
    if key not in _foretold:
        t = read_tables(spark, base_dir)
        signals = forecast.monthly_signals(
            t.accounts, t.subscriptions, t.churn_events, t.feature_usage, t.support_tickets, first="2023-04-01", last="2025-01-01"
        )
        _foretold.clear()  # one model at a time
        _foretold[key] = forecast.churn_forecast(signals, first_used="2024-07-01")
    return _foretold[key]


def churn_early_warning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk of churn within 30 days, per customer and first of a month from
    July 2024, learned from earlier months only; the ROC AUC is logged."""
    model = fit_early_warning(spark, base_dir)
    log.warning("early warning: ROC AUC %s over the days with known outcomes", model.auc)
    return model.scores


def churn_early_warning_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forecast against what happened: ``snapshot_date, customers, churned,
    expected, roc_auc`` per day, the AUC being that of all known days."""
    model = fit_early_warning(spark, base_dir)
    return forecast.forecast_quality(model)


def lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Realised and expected lifetime value per account."""
    t = read_tables(spark, base_dir)
    return lifetime.lifetime_value(t.subscriptions, t.accounts)


def lifetime_value_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean lifetime value per plan tier."""
    return lifetime.lifetime_value_by_plan(lifetime_value(spark, base_dir))


def escalation_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active accounts to contact after support escalations."""
    t = read_tables(spark, base_dir)
    return alerts.escalation_alerts(t.support_tickets, t.accounts)


def risk_signal_columns(spark: SparkSession, base_dir: str) -> list[str]:
    """Names of the signals the risk model learns from."""
    t = read_tables(spark, base_dir)
    signals = risk.account_signals(t.accounts, t.subscriptions, t.feature_usage, t.support_tickets)
    return [c for c in signals.columns if c not in ("account_id", "churn_flag")]


__all__ = [
    "churn_early_warning",
    "churn_early_warning_quality",
    "churn_risk_by_segment",
    "churn_risk_lift",
    "churn_risk_quality",
    "churn_risk_scores",
    "escalation_alerts",
    "fit_churn_risk",
    "fit_early_warning",
    "lifetime_value",
    "lifetime_value_by_plan",
    "risk_signal_columns",
]
