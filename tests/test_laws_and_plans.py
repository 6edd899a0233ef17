"""Laws between results, independence from partitioning, and the shape of
the physical plans (no Python in the hot path, filters at the scan)."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from churnlens.operators import churn, cleaning, cohorts, filters, forecast, revenue
from churnlens.plans import churn as churn_jobs
from churnlens.plans import cohorts as cohort_jobs
from churnlens.plans import dashboard, revenue as revenue_jobs, signals as signal_jobs
from churnlens.sources.tables import read_tables
from tests.conftest import data_dir

DATASETS = ("sf0.01", "odd")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("dataset", DATASETS)
def test_segment_totals_sum_to_accounts(spark, dataset):
    t = read_tables(spark, data_dir(dataset))
    n = t.accounts.count()
    for df in (churn.churn_by_plan(t.accounts), churn.churn_by_country(t.accounts), churn.churn_by_referral(t.accounts)):
        assert df.agg(F.sum("total")).collect()[0][0] == n
    long = churn.churn_rate_all_dimensions(t.accounts)
    for r in long.groupBy("dimension").agg(F.sum("total").alias("t")).collect():
        assert r.t == n
    cube = churn.churn_cube(t.accounts)
    grand = cube.filter("plan_all AND country_all AND referral_all").collect()
    assert len(grand) == 1 and grand[0].total == n
    by_plan = cube.filter("NOT plan_all AND country_all AND referral_all").agg(F.sum("total")).collect()[0][0]
    assert by_plan == n


@pytest.mark.parametrize("dataset", DATASETS)
def test_histogram_matrix_and_cohort_laws(spark, dataset):
    t = read_tables(spark, data_dir(dataset))
    days = churn.days_to_churn(t.churn_events, t.accounts)
    hist = churn.days_to_churn_histogram(days)
    assert hist.agg(F.sum("count")).collect()[0][0] == days.count()
    assert hist.count() <= 30
    counts = churn.reasons_by_plan(t.churn_events, t.accounts)
    matrix = churn.reasons_by_plan_matrix(counts)
    listed = counts.filter(F.col("reason_code").isin(*churn.DEFAULT_REASONS)).agg(F.sum("count")).collect()[0][0]
    cells = matrix.select(sum(F.col(r) for r in churn.DEFAULT_REASONS).alias("s")).agg(F.sum("s")).collect()[0][0]
    assert cells == listed
    by_rows = {r.cohort_month: r.churned for r in cohorts.cohort_retention(t.accounts, t.churn_events).collect()}
    by_accounts = {r.cohort_month: r.churned for r in cohorts.cohort_retention_accounts(t.accounts).collect()}
    assert by_rows.keys() == by_accounts.keys()
    assert all(by_rows[k] >= by_accounts[k] for k in by_rows)
    sizes = cohorts.cohort_sizes(t.accounts).agg(F.sum("cohort_size")).collect()[0][0]
    assert sizes == t.accounts.filter(F.col("signup_date").isNotNull()).count()
    monthly = churn.monthly_churn(t.churn_events).agg(F.sum("churn_count")).collect()[0][0]
    assert monthly == t.churn_events.count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_mrr_bridge_reconciles_with_active_mrr(spark, dataset):
    subs = read_tables(spark, data_dir(dataset)).subscriptions
    active = {r.month: r.active_mrr for r in revenue.monthly_active_mrr(subs).collect()}
    assert len(active) == 24
    moves = revenue.mrr_movements(subs).collect()
    assert len(moves) == 23
    months = sorted(active)
    for r in moves:
        prev = months[months.index(r.month) - 1]
        assert active[prev] + r.new_mrr + r.expansion_mrr - r.contraction_mrr - r.churned_mrr == active[r.month]
        assert min(r.new_mrr, r.expansion_mrr, r.contraction_mrr, r.churned_mrr) >= 0


def test_survival_never_rises(spark):
    rows = revenue_jobs.subscription_survival_curve(spark, data_dir("odd")).collect()
    values = [r.survival for r in rows]
    assert all(0.0 <= v <= 1.0 for v in values)
    assert all(a >= b for a, b in zip(values, values[1:]))


def test_results_do_not_depend_on_partitioning(spark):
    t = read_tables(spark, data_dir("odd"))
    spread = t.churn_events.repartition(7, "churn_date")
    accounts = t.accounts.repartition(3)
    a = cohorts.cohort_retention(t.accounts, t.churn_events)
    b = cohorts.cohort_retention(accounts, spread)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    x = churn.reasons_by_plan(t.churn_events, t.accounts)
    y = churn.reasons_by_plan(spread, accounts)
    assert x.exceptAll(y).count() == 0


def test_filter_reaches_the_parquet_scan(spark):
    folder = data_dir("sf0.01")
    t = read_tables(spark, folder)
    df = filters.filter_accounts(t.accounts, plans=["Pro"], countries=["DE", None])
    plan = _plan(df)
    assert "PushedFilters" in plan and "plan_tier" in plan.split("PushedFilters")[1]


def test_scans_read_only_the_needed_columns(spark):
    df = churn_jobs.churn_by_plan(spark, data_dir("sf0.01"))
    scan = [line for line in _plan(df).splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(scan)
    assert "account_name" not in text and "plan_tier" in text


def test_no_python_evaluation_in_any_plan(spark):
    folder = data_dir("sf0.001")
    jobs = [
        churn_jobs.churn_reasons,
        churn_jobs.reasons_by_plan_matrix,
        churn_jobs.days_to_churn_histogram,
        churn_jobs.days_to_churn_quantiles,
        cohort_jobs.cohort_series,
        cohort_jobs.cohort_activity_matrix,
        signal_jobs.feature_adoption,
        signal_jobs.top_churn_features_by_plan,
        signal_jobs.support_vs_churn_by_plan,
        revenue_jobs.mrr_movements,
        revenue_jobs.monthly_active_mrr,
        dashboard.key_findings,
        dashboard.input_quality_checks,
        dashboard.orphan_rows,
        dashboard.header_kpis,
    ]
    for job in jobs:
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan, job.__name__


def test_usage_is_aggregated_before_joining_subscriptions(spark):
    df = signal_jobs.top_churn_features(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join")
    assert join_at > 0 and "Aggregate" in plan[join_at:]


def _signals_plan(spark) -> str:
    t = read_tables(spark, data_dir("sf0.001"))
    return _plan(forecast.monthly_signals(
        t.accounts, t.subscriptions, t.churn_events, t.feature_usage, t.support_tickets, first="2024-01-01", last="2025-01-01"
    ))


def test_usage_is_shuffled_before_it_is_repeated_per_month(spark):
    assert not re.search(r"Exchange hashpartitioning\(account_id#\w+, snapshot_date#\w+, feature_name", _signals_plan(spark))


def test_cleaning_shuffles_rows_before_it_looks_for_copies(spark):
    plan = _plan(cleaning.without_copies(read_tables(spark, data_dir("sf0.001")).feature_usage, "usage_id"))
    assert not re.search("Aggregate|Sort", plan[plan.rindex("Exchange"):])


def test_partitions_stay_small_where_rows_are_repeated(spark):
    plan = _signals_plan(spark)
    assert plan.count("REPARTITION_BY_NUM") == 5 and "REPARTITION_BY_COL" not in plan
