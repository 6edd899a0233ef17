"""Dashboard jobs: filters, KPI cards, findings, SQL access and the full
refresh that produces every chart and table dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import churn, cohorts, filters, findings, quality, revenue, signals
from churnlens.operators.survival import subscription_survival_curve
from churnlens.plans import reference_sql
from churnlens.sources.tables import Tables, load_table, read_tables
from churnlens.sources.views import run_sql


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values offered by the three sidebar filters."""
    return filters.filter_options(load_table(spark, base_dir, "accounts"))


def filter_accounts(
    spark: SparkSession,
    base_dir: str,
    plans: Sequence | None = None,
    countries: Sequence | None = None,
    referrals: Sequence | None = None,
) -> DataFrame:
    """Accounts selected by the filters (all accounts by default)."""
    return filters.filter_accounts(load_table(spark, base_dir, "accounts"), plans, countries, referrals).drop(
        "cohort_month"
    )


def filter_churn_events(
    spark: SparkSession,
    base_dir: str,
    plans: Sequence | None = None,
    countries: Sequence | None = None,
    referrals: Sequence | None = None,
) -> DataFrame:
    """Churn events of the accounts selected by the filters."""
    return filters.filter_churn_events(
        load_table(spark, base_dir, "churn_events"),
        load_table(spark, base_dir, "accounts"),
        plans,
        countries,
        referrals,
    )


def account_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, active and churned accounts and churn rate of all accounts."""
    return filters.account_kpis(load_table(spark, base_dir, "accounts"))


def header_kpis(
    spark: SparkSession,
    base_dir: str,
    plans: Sequence | None = None,
    countries: Sequence | None = None,
    referrals: Sequence | None = None,
) -> DataFrame:
    """The five header cards for a filter selection."""
    return filters.header_kpis(
        load_table(spark, base_dir, "accounts"),
        load_table(spark, base_dir, "subscriptions"),
        plans,
        countries,
        referrals,
    )


def key_findings_from(tables: Tables, parts: dict[str, DataFrame] | None = None) -> DataFrame:
    """The six headline findings of a loaded data set; ``parts`` may carry
    already planned inputs (churn_reasons, monthly_churn, cohort_retention,
    churn_by_referral, churn_by_country, support_vs_churn) to share."""
    accounts, events = tables.accounts, tables.churn_events
    got = dict(parts or {})

    def part(name: str, build) -> DataFrame:
        return got[name] if name in got else build()

    return findings.key_findings(
        part("churn_reasons", lambda: churn.churn_reasons(events)),
        part("monthly_churn", lambda: churn.monthly_churn(events)),
        part("cohort_retention", lambda: cohorts.cohort_retention(accounts, events)),
        part("churn_by_referral", lambda: churn.churn_by_referral(accounts)),
        part("churn_by_country", lambda: churn.churn_by_country(accounts)),
        part("support_vs_churn", lambda: signals.support_vs_churn(accounts, tables.support_tickets)),
    )


def key_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six headline findings computed from the data."""
    return key_findings_from(read_tables(spark, base_dir))


def input_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the dirty conditions in the five tables."""
    return quality.input_quality_checks(read_tables(spark, base_dir))


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child rows whose parent row does not exist."""
    return quality.orphan_rows(read_tables(spark, base_dir))


def sql_over_views(spark: SparkSession, base_dir: str, statement: str | None = None) -> DataFrame:
    """Register the five prepared tables as views and run ``statement``; the
    default one sums up all five by plan tier."""
    return run_sql(spark, read_tables(spark, base_dir).as_dict(), statement or reference_sql("sql_over_views"))


def dashboard_datasets(
    tables: Tables,
    plans: Sequence | None = None,
    countries: Sequence | None = None,
    referrals: Sequence | None = None,
) -> dict[str, DataFrame]:
    """Every chart, card and table dataset of the five dashboard tabs.  The
    filter lists change the account cards only, as on the page."""
    a, s, e, u, t = (
        tables.accounts,
        tables.subscriptions,
        tables.churn_events,
        tables.feature_usage,
        tables.support_tickets,
    )
    days = churn.days_to_churn_counts(e, a)
    reasons_plan = churn.reasons_by_plan(e, a)
    retention = cohorts.cohort_retention(a, e)
    recent = cohorts.recent_cohorts(retention)
    rev = revenue.revenue_by_status(s)
    fvc = signals.feature_vs_churn(s, u)
    svc = signals.support_vs_churn(a, t)
    # One aggregate over accounts serves the three segment charts.
    segments = churn.churn_rate_all_dimensions(a)

    def segment(dim: str) -> DataFrame:
        return segments.filter(F.col("dimension") == dim).select(
            F.col("value").alias(dim), "churned", "total", "churn_rate"
        )

    shared = {
        "churn_reasons": churn.churn_reasons(e),
        "monthly_churn": churn.monthly_churn(e),
        "cohort_retention": retention,
        "churn_by_plan": segment("plan_tier"),
        "churn_by_country": segment("country"),
        "churn_by_referral": segment("referral_source"),
        "support_vs_churn": svc,
    }
    return {
        "header_kpis": filters.header_kpis(a, s, plans, countries, referrals),
        "filter_options": filters.filter_options(a),
        "churn_reasons": shared["churn_reasons"],
        "churn_by_plan": shared["churn_by_plan"],
        "monthly_churn": shared["monthly_churn"],
        "days_to_churn_histogram": churn.days_to_churn_histogram(days),
        "median_days_to_churn": churn.median_days_to_churn(days),
        "reasons_by_plan_matrix": churn.reasons_by_plan_matrix(reasons_plan),
        "churn_by_country": shared["churn_by_country"],
        "churn_by_referral": shared["churn_by_referral"],
        "cohort_series": cohorts.cohort_series(retention, recent),
        "cohort_detail": cohorts.cohort_detail(retention),
        "target_checks": cohorts.target_checks(a, retention),
        "feature_status_metrics": signals.status_metrics(fvc, signals.FEATURE_METRICS),
        "support_status_metrics": signals.status_metrics(svc, signals.SUPPORT_METRICS),
        "top_churn_features": signals.top_churn_features(u, s),
        "satisfaction_histogram": signals.satisfaction_histogram_by_account(t, a),
        "revenue_kpis": revenue.revenue_kpis(rev),
        "mrr_split": revenue.mrr_split(rev),
        "revenue_by_status": rev,
        "mrr_by_plan_status": revenue.mrr_by_plan_status(s, a),
        "subscription_survival_curve": subscription_survival_curve(s),
        "key_findings": key_findings_from(tables, shared),
    }


def dashboard_refresh(
    spark: SparkSession,
    base_dir: str,
    plans: Sequence | None = None,
    countries: Sequence | None = None,
    referrals: Sequence | None = None,
) -> DataFrame:
    """The whole dashboard run for a filter selection as one DataFrame of
    ``dataset, row`` pairs, each row a JSON object, so a single action produces
    every dataset.

    Each dataset is a small aggregate; the union runs them as one job.
    """
    datasets = dashboard_datasets(read_tables(spark, base_dir), plans, countries, referrals)
    parts = [
        df.select(F.lit(name).alias("dataset"), F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row"))
        for name, df in datasets.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
