"""Derived columns shared by the analyses."""

from __future__ import annotations

import datetime as dt

from churnlens.operators import prepare


def test_prepare_columns(spark):
    d = dt.date
    # Made-up subscription spans: open, reversed, NULL start.
    subs = spark.createDataFrame(
        [(1, d(2024, 12, 1), None), (2, d(2024, 3, 10), d(2024, 3, 1)), (3, None, d(2024, 1, 1))],
        "subscription_id long, start_date date, end_date date",
    )
    got = {r.subscription_id: (r.end_date_filled, r.duration_days) for r in prepare.subscription_duration(subs).collect()}
    assert got == {1: (d(2025, 1, 1), 31), 2: (d(2024, 3, 1), 0), 3: (d(2024, 1, 1), None)}
    accts = spark.createDataFrame([(1, d(2024, 2, 29), True), (2, None, None)], "account_id long, signup_date date, churn_flag boolean")
    rows = {r.account_id: r for r in prepare.status_label(prepare.signup_cohort(accts)).collect()}
    assert (rows[1].cohort_month, rows[1].cohort_str, rows[1].status) == (d(2024, 2, 1), "2024-02", "Churned")
    assert (rows[2].cohort_month, rows[2].cohort_str, rows[2].status) == (None, None, None)
