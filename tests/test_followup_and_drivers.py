"""Churn after tickets, onboarding, and the drivers of churn, on rows made up
for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from churnlens.operators import drivers, followup

D = dt.date.fromisoformat


def _at(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


def test_follow_up_after_a_ticket(spark):
    tickets = [
        (1, _at("2024-03-01T23:59:00"), True),  # 30 days before the event
        (1, _at("2024-02-29T10:00:00"), True),  # 31 days before it
        (1, _at("2024-03-31T08:00:00"), False),  # the day of the event
        (1, _at("2024-12-01T00:00:00"), False),  # 30 days before the last known day
        (1, _at("2024-12-02T00:00:00"), False),  # its follow-up isn't complete
        (1, _at("2024-03-01T01:00:00"), None),
        (2, _at("2024-03-01T01:00:00"), False),  # never churned
    ]
    events = [(1, D("2024-03-31")), (1, D("2024-03-31")), (1, D("2023-01-01"))]
    got = followup.churn_after_escalation(
        spark.createDataFrame(tickets, "account_id long, submitted_at timestamp_ntz, escalation_flag boolean"),
        spark.createDataFrame(events, "account_id long, churn_date date"),
        spans=(30, 60),
    )
    assert sorted(map(tuple, got.collect())) == [
        (30, False, 3, 0, 0.0), (30, True, 2, 1, 50.0), (60, False, 2, 0, 0.0), (60, True, 2, 2, 100.0),
    ]


def test_first_thirty_days(spark):
    accounts = [(1, D("2024-01-10")), (2, D("2024-01-31")), (3, None), (4, D("2024-02-01"))]
    usage = [
        (1, 11, D("2024-01-09"), "a", 100, 0),  # the day before signup
        (2, 11, D("2024-01-12"), "a", 5, 1),
        (2, 11, D("2024-01-12"), "a", 5, 1),
        (3, 12, D("2024-02-08"), None, None, None),  # day 30, by another subscription
        (4, 11, D("2024-02-09"), "b", 100, 0),  # day 31
        (5, 13, D("2024-02-09"), "b", 100, 0),  # no signup date
    ]
    tickets = [(1, _at("2024-02-08T23:00:00"), True), (1, _at("2024-02-09T00:00:00"), True), (2, _at("2024-01-31T00:00:00"), None)]
    got = followup.cohort_onboarding(
        spark.createDataFrame(accounts, "account_id long, signup_date date"),
        spark.createDataFrame([(11, 1), (12, 1), (13, 3)], "subscription_id long, account_id long"),
        spark.createDataFrame(usage, "usage_id long, subscription_id long, usage_date date, feature_name string, usage_count long, error_count long"),
        spark.createDataFrame(tickets, "account_id long, submitted_at timestamp_ntz, escalation_flag boolean"),
    )
    assert sorted(map(tuple, got.collect())) == [
        (D("2024-01-01"), 2, 1, 50.0, 2.0, 1.0, 5, 1, 2, 1),
        (D("2024-02-01"), 1, 0, 0.0, None, None, 0, 0, 0, 0),
    ]


SUBSCRIPTIONS = "account_id long, plan_tier string, billing_frequency string, churn_flag boolean"
ACCOUNTS = "account_id long, country string, referral_source string"


def test_driver_weights_are_the_minimum(spark):
    """At the minimum, each value's expected churn differs from its actual
    churn by exactly its weight.  One plan always churns, one country never."""
    accounts = [(a, ("DE", "de", None)[a % 3], ("ads", "event")[a % 2]) for a in range(12)]
    rows = [
        (i % 13, "Gone" if i % 10 == 0 else ("Pro", "Basic")[i % 2], (None, "annual")[i // 7 % 2],
         i % 10 == 0 or (i * i % 7 == 1 and i % 13 % 3 != 1))
        for i in range(400)
    ]
    got = drivers.churn_drivers(
        spark.createDataFrame([*rows, (1, "Unknown", None, None)], SUBSCRIPTIONS), spark.createDataFrame(accounts, ACCOUNTS)
    ).collect()
    weight = {(r.factor, r.value): math.log(r.odds_ratio) for r in got}
    owner = {a: (country, source) for a, country, source in accounts}
    cases = [(list(zip(drivers.FACTORS, (plan, billing, *owner[a]))), churned) for a, plan, billing, churned in rows if a in owner]
    assert {value for values, _ in cases for value in values} == set(weight)

    def expected(intercept, values):
        return 1 / (1 + math.exp(-intercept - sum(weight[v] for v in values)))

    low, high = -20.0, 20.0
    for _ in range(100):  # the intercept makes expected and actual churn equal
        middle = (low + high) / 2
        if sum(expected(middle, values) - churned for values, churned in cases) > 0:
            high = middle
        else:
            low = middle
    for key, w in weight.items():
        excess = sum(expected(low, values) - churned for values, churned in cases if key in values)
        assert excess + w == pytest.approx(0, abs=1e-7)
    for r in got:
        mine = [churned for values, churned in cases if (r.factor, r.value) in values]
        assert (r.subscriptions, r.churned) == (len(mine), sum(mine))


@pytest.mark.parametrize("flag", [True, False])
def test_no_odds_when_all_flags_are_equal(spark, flag):
    got = drivers.churn_drivers(
        spark.createDataFrame([(1, "Pro", "annual", flag)] * 3, SUBSCRIPTIONS), spark.createDataFrame([(1, None, "ads")], ACCOUNTS)
    ).collect()
    assert len(got) == 4 and all(r.odds_ratio is None and r.subscriptions == 3 for r in got)
