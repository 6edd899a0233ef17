"""Hand-sized tables with every awkward case, and results worked out by hand.

The rows are made up for the tests.  A1 and A5 have two churn events, A3 is
flagged without events, A2 is unflagged with one, A5 has an event before
signup and one on the signup day, A9 and U9 are orphans, U4 ends before it
starts, U5 starts after the books close, U1 logs use after it ended, and
the features f1 and f2 tie.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from churnlens.operators import churn, cohorts, filters, revenue, signals
from churnlens.plans import dashboard, reference_sql
from churnlens.sources.loaders import add_durations
from churnlens.sources.tables import Tables
from churnlens.sources.views import run_sql

D = dt.date.fromisoformat


def T(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def g(spark):
    accounts = spark.createDataFrame(
        [
            ("A1", D("2024-01-15"), "Basic", "DE", "partner", True),
            ("A2", D("2024-01-31"), "Pro", "US", "event", False),
            ("A3", D("2024-02-01"), "Pro", "DE", "event", True),
            ("A4", D("2024-02-29"), "Enterprise", "US", "partner", False),
            ("A5", D("2024-04-10"), "Basic", None, "ads", True),
            ("A6", D("2024-05-05"), "Enterprise", "US", "ads", False),
        ],
        "account_id string, signup_date date, plan_tier string, country string, referral_source string, churn_flag boolean",
    )
    events = spark.createDataFrame(
        [
            ("A1", D("2024-03-15"), "features"),
            ("A1", D("2024-06-01"), "pricing"),
            ("A2", D("2024-03-01"), "features"),
            ("A5", D("2024-04-01"), "support"),
            ("A5", D("2024-04-10"), "features"),
            ("A9", D("2024-06-20"), None),
        ],
        "account_id string, churn_date date, reason_code string",
    )
    subs = spark.createDataFrame(
        [
            ("U1", "A1", D("2024-01-15"), D("2024-03-15"), "Basic", Decimal("100"), True),
            ("U2", "A1", D("2024-04-01"), None, "Pro", Decimal("300"), False),
            ("U3", "A2", D("2024-02-01"), None, "Pro", Decimal("200"), False),
            ("U4", "A3", D("2024-03-10"), D("2024-03-01"), "Pro", Decimal("401"), True),
            ("U5", "A4", D("2025-02-01"), None, "Enterprise", Decimal("1000"), False),
            ("U6", "A9", D("2024-12-01"), None, "Basic", Decimal("50"), False),
        ],
        "subscription_id string, account_id string, start_date date, end_date date, plan_tier string, "
        "mrr_amount decimal(18,2), churn_flag boolean",
    )
    usage = spark.createDataFrame(
        [
            ("U1", D("2024-01-20"), "f1", 10, 1),
            ("U1", D("2024-01-21"), "f1", 5, 0),
            ("U1", D("2024-04-01"), "f2", 15, 2),
            ("U2", D("2024-04-05"), "f1", 7, 0),
            ("U3", D("2024-02-10"), "f3", 4, 1),
            ("U9", D("2024-05-01"), "f3", 99, 9),
        ],
        "subscription_id string, usage_date date, feature_name string, usage_count bigint, error_count bigint",
    )
    tickets = spark.createDataFrame(
        [
            ("A1", T("2024-02-01 09:00:00"), T("2024-02-02 09:00:00"), 5.0, False),
            ("A1", T("2024-03-01 09:00:00"), T("2024-03-01 17:00:00"), 3.0, True),
            ("A2", T("2024-02-15 09:00:00"), None, None, True),
            ("A4", T("2024-03-05 09:00:00"), T("2024-03-06 09:00:00"), 4.0, False),
            ("A5", T("2024-04-11 09:00:00"), T("2024-04-12 09:00:00"), 1.0, False),
            ("A9", T("2024-05-01 09:00:00"), T("2024-05-02 09:00:00"), 2.0, True),
        ],
        "account_id string, submitted_at timestamp_ntz, closed_at timestamp_ntz, satisfaction_score double, "
        "escalation_flag boolean",
    )
    return {"a": accounts, "e": events, "s": add_durations(subs), "u": usage, "t": tickets}


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_durations_clip_negative_spans(g):
    got = dict(rows(g["s"], "subscription_id", "duration_days"))
    assert got == {"U1": 60, "U2": 275, "U3": 335, "U4": 0, "U5": 0, "U6": 31}


def test_filter_churn_events_keeps_events_of_selected_accounts(g):
    got = sorted(rows(filters.filter_churn_events(g["e"], g["a"], plans=["Basic"]), "account_id", "churn_date"))
    assert got == [("A1", D("2024-03-15")), ("A1", D("2024-06-01")), ("A5", D("2024-04-01")), ("A5", D("2024-04-10"))]


def test_churn_reasons_share_and_order(g):
    got = rows(churn.churn_reasons(g["e"]), "reason_code", "count", "pct")
    assert got == [("features", 3, 50.0), ("pricing", 1, 16.7), ("support", 1, 16.7), (None, 1, 16.7)]


def test_churn_rate_by_segment(g):
    assert rows(churn.churn_by_plan(g["a"]), "plan_tier", "churned", "total", "churn_rate") == [
        ("Basic", 2, 2, 100.0),
        ("Pro", 1, 2, 50.0),
        ("Enterprise", 0, 2, 0.0),
    ]
    assert rows(churn.churn_by_country(g["a"]), "country", "churned", "total", "churn_rate") == [
        ("DE", 2, 2, 100.0),
        (None, 1, 1, 100.0),
        ("US", 0, 3, 0.0),
    ]
    assert rows(churn.churn_by_referral(g["a"]), "referral_source", "churn_rate") == [
        ("ads", 50.0),
        ("event", 50.0),
        ("partner", 50.0),
    ]


def test_monthly_churn_has_no_empty_months(g):
    got = rows(churn.monthly_churn(g["e"]), "month", "churn_count")
    assert got == [(D("2024-03-01"), 2), (D("2024-04-01"), 2), (D("2024-06-01"), 2)]


def test_days_to_churn_histogram_and_median(g):
    days = churn.days_to_churn(g["e"], g["a"])
    assert sorted(r[0] for r in days.collect()) == [0, 30, 60, 138]
    assert rows(churn.median_days_to_churn(days), "median_days") == [(45.0,)]
    hist = rows(churn.days_to_churn_histogram(days), "bin_start", "bin_end", "count")
    assert hist == [(0, 5, 1), (30, 35, 1), (60, 65, 1), (135, 140, 1)]


def test_reasons_by_plan_and_matrix(g):
    counts = churn.reasons_by_plan(g["e"], g["a"])
    assert rows(counts, "plan_tier", "reason_code", "count") == [
        ("Basic", "features", 2),
        ("Basic", "pricing", 1),
        ("Basic", "support", 1),
        ("Pro", "features", 1),
    ]
    matrix = churn.reasons_by_plan_matrix(counts, ["features", "pricing", "support"])
    assert rows(matrix, "plan_tier", "features", "pricing", "support") == [("Basic", 2, 1, 1), ("Pro", 1, 0, 0)]


def test_cohort_retention_both_count_modes(g):
    by_rows = rows(
        cohorts.cohort_retention(g["a"], g["e"], "rows"), "cohort_month", "cohort_size", "churned", "retention_rate", "churn_rate"
    )
    assert by_rows == [
        (D("2024-01-01"), 2, 2, 0.0, 100.0),
        (D("2024-02-01"), 2, 1, 50.0, 50.0),
        (D("2024-04-01"), 1, 2, -100.0, 200.0),
        (D("2024-05-01"), 1, 0, 100.0, 0.0),
    ]
    by_accounts = rows(
        cohorts.cohort_retention_accounts(g["a"]), "cohort_month", "cohort_size", "churned", "retention_rate", "churn_rate"
    )
    assert by_accounts == [
        (D("2024-01-01"), 2, 1, 50.0, 50.0),
        (D("2024-02-01"), 2, 1, 50.0, 50.0),
        (D("2024-04-01"), 1, 1, 0.0, 100.0),
        (D("2024-05-01"), 1, 0, 100.0, 0.0),
    ]
    recent = cohorts.recent_cohorts(cohorts.cohort_retention(g["a"], g["e"]), 2)
    assert rows(recent, "cohort_month") == [(D("2024-04-01"),), (D("2024-05-01"),)]


def test_usage_signals(g):
    per_sub = sorted(rows(signals.usage_by_subscription(g["u"]), "subscription_id", "total_usage", "unique_features", "errors"))
    assert per_sub == [("U1", 30, 2, 3), ("U2", 7, 1, 0), ("U3", 4, 1, 1), ("U9", 99, 1, 9)]
    fvc = rows(signals.feature_vs_churn(g["s"], g["u"]), "churn_flag", "avg_usage", "avg_features", "avg_errors")
    assert fvc == [(False, 5.5, 1.0, 0.5), (True, 30.0, 2.0, 3.0)]
    top = rows(signals.top_churn_features(g["u"], g["s"]), "feature_name", "usage_count")
    assert top == [("f1", 15), ("f2", 15)]


def test_support_signals(g):
    per_acct = sorted(rows(signals.tickets_by_account(g["t"]), "account_id", "ticket_count", "avg_sat", "escalations"))
    assert per_acct == [("A1", 2, 4.0, 1), ("A2", 1, None, 1), ("A4", 1, 4.0, 0), ("A5", 1, 1.0, 0), ("A9", 1, 2.0, 1)]
    svc = rows(signals.support_vs_churn(g["a"], g["t"]), "churn_flag", "avg_tickets", "avg_satisfaction", "avg_escalations")
    assert svc == [(False, 1.0, 4.0, 0.5), (True, 1.5, 2.5, 0.5)]
    hist = sorted(rows(signals.satisfaction_histogram(signals.satisfaction_scores(g["t"], g["a"])), "status", "bin_start", "count"))
    assert hist == [("Active", 4.0, 1), ("Churned", 1.0, 1), ("Churned", 3.0, 1), ("Churned", 5.0, 1)]


def test_account_kpis_with_and_without_selection(g):
    assert rows(filters.account_kpis(g["a"]), "total", "active", "churned", "churn_rate") == [(6, 3, 3, 50.0)]
    empty = filters.account_kpis(filters.filter_accounts(g["a"], plans=[]))
    assert rows(empty, "total", "active", "churned", "churn_rate") == [(0, 0, 0, 0.0)]


def test_revenue(g):
    rev = revenue.revenue_by_status(g["s"])
    assert rows(rev, "churn_flag", "avg_mrr", "total_mrr", "avg_lifetime_days") == [
        (False, 388.0, 1550.0, 160.0),
        (True, 251.0, 501.0, 30.0),
    ]
    assert rows(revenue.revenue_kpis(rev), "active_mrr", "lost_mrr", "avg_lifetime_active", "avg_lifetime_churned") == [
        (1550.0, 501.0, 160.0, 30.0)
    ]
    assert rows(revenue.mrr_split(rev), "status", "total_mrr", "pct") == [("Active", 1550.0, 75.6), ("Churned", 501.0, 24.4)]
    k5 = rows(revenue.mrr_by_plan_status(g["s"], g["a"]), "plan_tier", "acct_churn", "mrr_amount", "status")
    assert k5 == [
        ("Basic", True, 100.0, "Churned"),
        ("Enterprise", False, 1000.0, "Active"),
        ("Pro", False, 200.0, "Active"),
        ("Pro", True, 350.5, "Churned"),
    ]


def test_rounding_ties_follow_each_rule(spark):
    # 16 accounts with one churned: 6.25 rounds to 6.3 in the segment rates
    # and to 6.2 in the cohort table.
    data = [(f"X{i}", D("2024-03-03"), "Basic", "US", "ads", i == 0) for i in range(16)]
    accts = spark.createDataFrame(
        data, "account_id string, signup_date date, plan_tier string, country string, referral_source string, churn_flag boolean"
    )
    assert rows(churn.churn_by_plan(accts), "churn_rate") == [(6.3,)]
    assert rows(cohorts.cohort_retention_accounts(accts), "churn_rate", "retention_rate") == [(6.2, 93.8)]


def test_null_flags_single_status_and_empty_input(spark, g):
    accts = spark.createDataFrame(
        [("N1", D("2024-01-01"), "Basic", "US", "ads", None), ("N2", None, "Basic", "US", "ads", None)],
        "account_id string, signup_date date, plan_tier string, country string, referral_source string, churn_flag boolean",
    )
    assert rows(churn.churn_by_plan(accts), "plan_tier", "churned", "total", "churn_rate") == [("Basic", 0, 2, None)]
    assert rows(filters.account_kpis(accts), "total", "active", "churned") == [(2, 2, 0)]
    assert rows(cohorts.cohort_sizes(accts), "cohort_month", "cohort_size") == [(D("2024-01-01"), 1)]
    only_active = g["s"].filter("churn_flag = false")
    kpis = rows(revenue.revenue_kpis(revenue.revenue_by_status(only_active)), "lost_mrr", "avg_lifetime_churned")
    assert kpis == [(0.0, 0.0)]
    empty_days = churn.days_to_churn(g["e"].limit(0), g["a"])
    assert churn.days_to_churn_histogram(empty_days).count() == 0
    assert rows(churn.median_days_to_churn(empty_days), "median_days") == [(None,)]


def test_filter_lists_none_empty_and_null_values(g):
    a = g["a"]
    assert filters.filter_accounts(a).count() == 6
    assert filters.filter_accounts(a, countries=[]).count() == 0
    assert sorted(r.account_id for r in filters.filter_accounts(a, countries=[None]).collect()) == ["A5"]
    picked = filters.filter_accounts(a, plans=["Basic"], countries=["DE", None])
    assert sorted(r.account_id for r in picked.collect()) == ["A1", "A5"]
    assert filters.filter_accounts(a, countries=["de"]).count() == 0
    kpis = filters.header_kpis(a, g["s"], plans=["Pro"]).collect()[0]
    assert (kpis.total_accounts, kpis.churned_accounts, kpis.churn_rate, kpis.avg_lifetime_active) == (2, 1, 50.0, 160.0)


def test_pre_aggregated_paths_agree_with_row_paths(g):
    rows_hist = churn.days_to_churn_histogram(churn.days_to_churn(g["e"], g["a"]))
    pair_hist = churn.days_to_churn_histogram(churn.days_to_churn_counts(g["e"], g["a"]))
    assert rows_hist.collect() == pair_hist.collect()
    by_rows = signals.satisfaction_histogram(signals.satisfaction_scores(g["t"], g["a"]))
    by_account = signals.satisfaction_histogram_by_account(g["t"], g["a"])
    assert by_rows.collect() == by_account.collect()


def test_quantile_tables_keep_their_rows_on_no_values(g):
    empty = churn.days_to_churn(g["e"].limit(0), g["a"])
    exact = rows(churn.days_to_churn_quantiles(empty), "p", "days")
    assert exact == [(0.1, None), (0.25, None), (0.5, None), (0.75, None), (0.9, None)]
    approx = rows(churn.approx_days_to_churn_quantiles(empty), "p", "days")
    assert approx == exact
    assert rows(churn.approx_median_days_to_churn(empty), "median_days") == [(None,)]


def test_an_event_delivered_twice_counts_once(spark):
    events = spark.createDataFrame(
        [
            (1, "A1", D("2024-03-15"), "pricing", Decimal("50.00"), True),
            (1, "A1", D("2024-03-15"), "pricing", Decimal("50.00"), True),
            (2, "A1", D("2024-03-20"), "pricing", None, False),
        ],
        "churn_event_id bigint, account_id string, churn_date date, reason_code string, "
        "refund_amount_usd decimal(18,2), is_reactivation boolean",
    )
    accounts = spark.createDataFrame([("A1", "Pro")], "account_id string, plan_tier string")
    paid = churn.refund_impact(events)
    assert rows(paid, "events", "refunded_events", "total_refund", "avg_refund") == [(2, 1, Decimal("50.00"), 50.0)]
    back = churn.reactivation_rate(events, accounts)
    assert rows(back, "plan_tier", "events", "reactivated", "reactivation_pct") == [("Pro", 2, 1, 50.0)]


@pytest.fixture(scope="module")
def tables(g):
    return Tables(g["a"], g["s"], g["e"], g["u"], g["t"])


def test_default_statement_over_all_views(spark, tables):
    got = run_sql(spark, tables.as_dict(), reference_sql("sql_over_views")).collect()
    assert sorted(map(tuple, got)) == [
        ("Basic", 2, 2, Decimal("300.00"), 37, 3, 4), ("Enterprise", 2, 1, Decimal("1000.00"), 0, 1, 0), ("Pro", 2, 2, Decimal("200.00"), 4, 1, 1),
    ]


def test_filter_options(g):
    assert [tuple(r) for r in filters.filter_options(g["a"]).collect()] == [
        ("country", "DE"), ("country", "US"), ("country", None),
        ("plan_tier", "Basic"), ("plan_tier", "Enterprise"), ("plan_tier", "Pro"),
        ("referral_source", "ads"), ("referral_source", "event"), ("referral_source", "partner"),
    ]


def test_cohort_counts_and_tables(g):
    months = [D("2024-01-01"), D("2024-02-01"), D("2024-04-01")]
    by_month = cohorts.events_by_churn_month(g["e"], g["a"]).collect()
    assert list(map(tuple, by_month)) == [(D("2024-03-01"), 2), (D("2024-04-01"), 2), (D("2024-06-01"), 2)]
    assert list(map(tuple, cohorts.cohort_churned(g["a"], g["e"]).collect())) == list(zip(months, [2, 1, 2]))
    assert list(map(tuple, cohorts.cohort_churned(g["a"], g["e"], "accounts").collect())) == list(zip(months, [1, 1, 1]))
    retention = cohorts.cohort_retention(g["a"], g["e"])
    detail = cohorts.cohort_detail(retention)
    assert detail.columns == ["Cohort Month", "New Accounts", "Churned", "Retention %", "Churn %"]
    assert list(map(tuple, detail.collect())) == [
        ("2024-01", 2, 2, 0.0, 100.0), ("2024-02", 2, 1, 50.0, 50.0), ("2024-04", 1, 2, -100.0, 200.0), ("2024-05", 1, 0, 100.0, 0.0)
    ]
    series = {(r.cohort_str, r.metric): r.value for r in cohorts.cohort_series(retention, cohorts.recent_cohorts(retention, 2)).collect()}
    assert series == {
        ("2024-04", "retention_rate"): -100, ("2024-05", "retention_rate"): 100, ("2024-04", "churn_rate"): 200, ("2024-05", "churn_rate"): 0,
        ("2024-01", "cohort_size"): 2, ("2024-02", "cohort_size"): 2, ("2024-04", "cohort_size"): 1, ("2024-05", "cohort_size"): 1,
        ("2024-01", "churned"): 2, ("2024-02", "churned"): 1, ("2024-04", "churned"): 2, ("2024-05", "churned"): 0,
    }
    checks = cohorts.target_checks(g["a"], retention).collect()
    assert list(map(tuple, checks)) == [
        ("overall_churn_rate", "all", 50.0, 15.0, False), ("cohort_retention", "2024-01", 0.0, 80.0, False),
        ("cohort_retention", "2024-02", 50.0, 80.0, False), ("cohort_retention", "2024-04", -100.0, 80.0, False),
        ("cohort_retention", "2024-05", 100.0, 80.0, True),
    ]


def test_comparisons_in_long_form(g):
    long = signals.feature_status_metrics(g["s"], g["u"]).unionByName(signals.support_status_metrics(g["a"], g["t"]))
    assert {(r.status, r.metric): r.value for r in long.collect()} == {
        ("Churned", "avg_usage"): 30, ("Churned", "avg_features"): 2, ("Churned", "avg_errors"): 3,
        ("Active", "avg_usage"): 5.5, ("Active", "avg_features"): 1, ("Active", "avg_errors"): 0.5,
        ("Churned", "avg_tickets"): 1.5, ("Churned", "avg_satisfaction"): 2.5, ("Churned", "avg_escalations"): 0.5,
        ("Active", "avg_tickets"): 1, ("Active", "avg_satisfaction"): 4, ("Active", "avg_escalations"): 0.5,
    }


def test_key_findings(tables):
    """Ties go to the first name, and a missing country comes last."""
    assert list(map(tuple, dashboard.key_findings_from(tables).collect())) == [
        ("top_reason", "features", 50.0), ("peak_month", "2024-03", 2.0), ("worst_cohort", "2024-04", -100.0),
        ("best_referral", "ads", 50.0), ("worst_country", "DE", 100.0), ("escalation_ratio", "churned_vs_active", 1.0),
    ]
