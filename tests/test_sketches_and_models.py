"""Sketch-based answers stay within their error bounds of the exact ones,
and the account models behave as described."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnlens.operators import churn, forecast, signals
from churnlens.plans import churn as churn_jobs
from churnlens.plans import models
from churnlens.plans import signals as signal_jobs
from churnlens.sources.tables import load_table, read_tables
from tests.conftest import data_dir, duckdb_rows

DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_quantiles_within_rank_bound(spark, dataset):
    folder = data_dir(dataset)
    values = sorted(r[0] for r in churn_jobs.days_to_churn(spark, folder).collect())
    n = len(values)
    approx = {r.p: r.days for r in churn_jobs.approx_days_to_churn_quantiles(spark, folder).collect()}
    assert sorted(approx) == [0.1, 0.25, 0.5, 0.75, 0.9]
    previous = -math.inf
    for p, v in sorted(approx.items()):
        positions = [i for i, x in enumerate(values) if x == v]
        assert positions and min(abs(i - (n - 1) * p) for i in positions) <= 0.01 * n
        assert v >= previous
        previous = v
    median = churn_jobs.approx_median_days_to_churn(spark, folder).collect()[0].median_days
    positions = [i for i, x in enumerate(values) if x == median]
    assert min(abs(i - (n - 1) / 2) for i in positions) <= 0.01 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_counts_within_error(spark, dataset):
    folder = data_dir(dataset)
    usage = load_table(spark, folder, "feature_usage")
    exact = {
        r.feature_name: (r.n, r.rows)
        for r in usage.groupBy("feature_name")
        .agg(F.count_distinct("subscription_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    for r in signal_jobs.approx_feature_reach(spark, folder).collect():
        n, rows = exact[r.feature_name]
        assert r.usage_rows == rows
        assert abs(r.subscriptions_approx - n) <= (1 if n < 20 else 0.05 * n)
    per_sub = {r.subscription_id: r for r in signals.usage_by_subscription(usage).collect()}
    approx = signal_jobs.approx_unique_features(spark, folder).collect()
    assert len(approx) == len(per_sub)
    for r in approx:
        e = per_sub[r.subscription_id]
        assert (r.total_usage, r.errors) == (e.total_usage, e.errors)
        assert abs(r.unique_features_approx - e.unique_features) <= max(1, 0.05 * e.unique_features)


def test_exact_quantiles_interpolate(spark):
    days = spark.createDataFrame([(v,) for v in (1, 2, 3, 4, 10)], "days_to_churn long")
    got = {r.p: r.days for r in churn.days_to_churn_quantiles(days).collect()}
    # h = 4p: 0.4 -> 1.4, 1.0 -> 2, 2.0 -> 3, 3.0 -> 4, 3.6 -> 4 + 0.6*6
    assert got == pytest.approx({0.1: 1.4, 0.25: 2.0, 0.5: 3.0, 0.75: 4.0, 0.9: 7.6})


def test_churn_risk_scores_every_account_and_beats_chance(spark):
    folder = data_dir("sf0.01")
    model = models.fit_churn_risk(spark, folder)
    accounts = load_table(spark, folder, "accounts")
    scores = model.scores
    assert scores.count() == accounts.select("account_id").distinct().count()
    assert scores.filter((F.col("churn_risk") < 0) | (F.col("churn_risk") > 1) | F.col("churn_risk").isNull()).count() == 0
    assert model.test_accounts > 0 and model.train_accounts > model.test_accounts
    assert model.auc > 0.6


def test_risk_signals_do_not_use_flags_or_events(spark):
    names = models.risk_signal_columns(spark, data_dir("sf0.001"))
    assert not any("churn" in n or "reason" in n or "refund" in n for n in names)


def test_lifetime_value_realised_revenue_by_hand(spark):
    import datetime as dt
    from decimal import Decimal

    from churnlens.operators.lifetime import DAYS_PER_MONTH, lifetime_value

    # Made-up rows: one closed and one open subscription, and an orphan.
    subs = spark.createDataFrame(
        [
            (1, dt.date(2024, 1, 1), dt.date(2024, 7, 1), Decimal("100.00")),
            (1, dt.date(2024, 10, 1), None, Decimal("50.00")),
            (9, dt.date(2024, 1, 1), None, Decimal("10.00")),
        ],
        "account_id long, start_date date, end_date date, mrr_amount decimal(18,2)",
    )
    accts = spark.createDataFrame(
        [(1, "Pro", False, dt.date(2024, 1, 1)), (2, "Pro", True, dt.date(2024, 1, 1))],
        "account_id long, plan_tier string, churn_flag boolean, signup_date date",
    )
    got = {r.account_id: r for r in lifetime_value(subs, accts).collect()}
    assert set(got) == {1, 2}
    realised = 100 * 182 / DAYS_PER_MONTH + 50 * 92 / DAYS_PER_MONTH
    assert got[1].realized_revenue == pytest.approx(realised)
    assert got[1].current_mrr == 50.0
    assert got[2].realized_revenue == 0.0 and got[2].expected_lifetime_value == 0.0
    rate = 1 / (2 * 366 / DAYS_PER_MONTH)
    assert got[1].plan_monthly_churn_rate == pytest.approx(rate)
    assert got[1].expected_lifetime_value == pytest.approx(realised + 50 / rate)


def test_escalation_alerts_follow_the_rules(spark):
    import datetime as dt

    from churnlens.operators.alerts import escalation_alerts

    ts = dt.datetime
    # Made-up tickets of five accounts.
    tickets = spark.createDataFrame(
        [
            (1, ts(2024, 12, 1), None, None, True),  # open recent escalation
            (2, ts(2024, 12, 2), ts(2024, 12, 3), 1.0, True),  # low score
            (3, ts(2024, 12, 2), ts(2024, 12, 3), 5.0, True),  # one good escalation only
            (4, ts(2024, 1, 2), None, None, True),  # open but not recent
            (5, ts(2024, 12, 2), None, None, True),  # churned account
        ],
        "account_id long, submitted_at timestamp_ntz, closed_at timestamp_ntz, satisfaction_score double, "
        "escalation_flag boolean",
    )
    accts = spark.createDataFrame(
        [(1, "Basic", False), (2, "Pro", None), (3, "Pro", False), (4, "Pro", False), (5, "Pro", True)],
        "account_id long, plan_tier string, churn_flag boolean",
    )
    got = {r.account_id: r for r in escalation_alerts(tickets, accts).collect()}
    assert set(got) == {1, 2}
    assert got[1].priority == "high" and got[1].reason == "open escalation"
    assert got[2].reason == "low satisfaction"


def test_lifetime_value_by_plan_matches_its_accounts(spark):
    folder = data_dir("sf0.01")
    per_account = models.lifetime_value(spark, folder).collect()
    by_plan = {r.plan_tier: r for r in models.lifetime_value_by_plan(spark, folder).collect()}
    groups: dict = {}
    for r in per_account:
        groups.setdefault(r.plan_tier, []).append(r)
    assert set(groups) == set(by_plan)
    for plan, rows in groups.items():
        got = by_plan[plan]
        assert got.accounts == len(rows)
        assert got.avg_realized_revenue == pytest.approx(sum(r.realized_revenue for r in rows) / len(rows))
        assert got.avg_expected_lifetime_value == pytest.approx(
            sum(r.expected_lifetime_value for r in rows) / len(rows)
        )


def test_risk_by_segment_is_calibrated_overall(spark):
    folder = data_dir("sf0.01")
    rows = models.churn_risk_by_segment(spark, folder).collect()
    accounts = load_table(spark, folder, "accounts")
    assert sum(r.accounts for r in rows) == accounts.count()
    total = sum(r.accounts for r in rows)
    mean_risk = sum(r.mean_risk * r.accounts for r in rows) / total
    observed = accounts.agg(F.avg(F.col("churn_flag").cast("double"))).collect()[0][0]
    # A regularised logistic fit keeps the mean score near the base rate.
    assert abs(mean_risk - observed) < 0.05


def test_risk_lift_ranks_held_out_accounts(spark):
    folder = data_dir("sf0.01")
    rows = models.churn_risk_lift(spark, folder).collect()
    model = models.fit_churn_risk(spark, folder)
    assert sum(r.accounts for r in rows) == model.test_accounts
    assert [r.decile for r in rows] == sorted(r.decile for r in rows)
    assert all(1 <= r.decile <= 10 for r in rows)
    by = {r.decile: r for r in rows}
    # The riskiest decile churns more than the least risky one.
    assert by[min(by)].observed_churn_rate > by[max(by)].observed_churn_rate
    means = [by[d].mean_risk for d in sorted(by)]
    assert all(a >= b for a, b in zip(means, means[1:]))


def test_early_warning_knows_nothing_of_the_future(spark):
    """Rows recorded from a day on don't change what is known on that day."""
    t = read_tables(spark, data_dir("sf0.001"))
    day = "2024-10-01"

    def known(events, usage, tickets, subscriptions):
        signals = forecast.monthly_signals(t.accounts, subscriptions, events, usage, tickets, first=day, last=day)
        return sorted(map(tuple, signals.drop("churned").collect()))

    late_score = F.when(F.col("closed_at") < day, F.col("satisfaction_score"))
    before = known(
        t.churn_events.filter(F.col("churn_date") < day),
        t.feature_usage.filter(F.col("logged_at") < day),
        t.support_tickets.filter(F.col("submitted_at") < day).withColumn("satisfaction_score", late_score),
        t.subscriptions.withColumn("end_date", F.when(F.col("end_date") <= day, F.col("end_date"))),
    )
    assert before and before == known(t.churn_events, t.feature_usage, t.support_tickets, t.subscriptions)


def test_early_warning_beats_chance_on_later_months(spark):
    folder = data_dir("sf0.01")
    rows = models.churn_early_warning(spark, folder).collect()
    assert len({(r.account_id, r.snapshot_date) for r in rows}) == len(rows)
    assert all(0 <= r.churn_risk <= 1 for r in rows)
    assert {r.snapshot_date.isoformat() for r in rows if r.churned is None} == {"2025-01-01"}
    _, want = duckdb_rows(folder, """
        SELECT d.day, count(DISTINCT a.account_id), count(DISTINCT a.account_id) FILTER (WHERE e.account_id IS NOT NULL)
        FROM (SELECT CAST(unnest(range(DATE '2024-07-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS day) d
        JOIN subscriptions s ON s.start_date <= d.day AND (s.end_date IS NULL OR s.end_date > d.day)
        JOIN accounts a USING (account_id)
        LEFT JOIN churn_events e ON e.account_id = a.account_id AND e.churn_date BETWEEN d.day AND d.day + 29
        GROUP BY 1""")
    quality = models.churn_early_warning_quality(spark, folder).collect()
    assert sorted((r.snapshot_date, r.customers, r.churned) for r in quality) == sorted(want)
    assert all(r.roc_auc > 0.75 for r in quality)
