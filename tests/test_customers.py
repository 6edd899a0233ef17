"""Hand-sized cases of engagement, conversion, lost revenue, comments and
cleaning.  The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from churnlens.operators import cleaning, engagement
from churnlens.sources.tables import read_tables
from tests.conftest import data_dir

D = dt.date.fromisoformat
EVENTS = "churn_event_id long, account_id long, churn_date date, reason_code string, feedback_text string"
SUBSCRIPTIONS = (
    "subscription_id long, account_id long, start_date date, end_date date, plan_tier string, mrr_amount decimal(18,2), "
    "churn_flag boolean, is_trial boolean"
)
USAGE = "usage_id long, subscription_id long, usage_date date, feature_name string, usage_count long, error_count long"


@pytest.fixture(scope="module")
def subscriptions(spark):
    rows = [
        (1, 10, D("2024-01-01"), D("2024-03-01"), "Pro", Decimal("100.10"), True, False),
        (2, 10, D("2024-01-05"), None, "Pro", Decimal("50.00"), True, True),
        (3, 20, D("2024-02-03"), None, "Basic", None, False, True),
        (4, 20, D("2024-02-13"), None, "Basic", Decimal("5.00"), None, False),
        (5, 30, D("2024-02-28"), D("2024-05-01"), None, Decimal("7.00"), True, True),
        (6, 40, D("2024-02-01"), None, "Pro", Decimal("9.00"), False, None),
    ]
    return spark.createDataFrame(rows, SUBSCRIPTIONS)


def test_weeks_before_churn(spark, subscriptions):
    events = [(1, 10, D("2024-03-29"), None, None), (1, 10, D("2024-03-29"), None, None), (2, 10, D("2024-03-30"), None, None)]
    usage = [
        (1, 1, D("2024-03-29"), "a", 1000, 0),  # the day of one event, the day before the other
        (2, 2, D("2024-03-22"), "a", 3, 0),  # 7 and 8 days before
        (2, 2, D("2024-03-22"), "a", 3, 0),
        (3, 1, D("2024-03-15"), "a", None, 0),  # 14 and 15 days before
        (4, 1, D("2024-03-22"), None, 50, 0),
        (5, 3, D("2024-03-22"), "b", 50, 0),  # another account
    ]
    got = engagement.feature_dropoff(spark.createDataFrame(events, EVENTS), subscriptions, spark.createDataFrame(usage, USAGE), weeks=2)
    assert sorted(map(tuple, got.collect())) == [("a", 1, 2, 1003), ("a", 2, 2, 3)]


def test_windows_of_falling_use(spark, subscriptions):
    accounts = spark.createDataFrame([(10, None), (20, False), (30, True), (40, False)], "account_id long, churn_flag boolean")
    usage = [
        (1, 1, D("2024-11-02"), "a", 4, 0), (2, 2, D("2024-12-01"), "a", 4, 0), (3, 2, D("2024-12-02"), "a", 6, 0),
        (4, 1, D("2024-11-01"), "a", 99, 0), (5, 1, D("2025-01-01"), "a", 99, 0), (3, 2, D("2024-12-02"), "a", 6, 0),
        (6, 5, D("2024-11-20"), "a", 9, 0), (7, 3, D("2024-11-20"), "a", 5, 0), (8, 4, D("2024-12-31"), "a", 5, 0),
        (9, 6, D("2024-11-20"), "a", 2, 0),
    ]
    got = engagement.engagement_drops(accounts, subscriptions, spark.createDataFrame(usage, USAGE))
    assert sorted(map(tuple, got.collect())) == [(10, 8, 6, 25.0), (40, 2, 0, 100.0)]


def test_signals_that_never_vary_have_no_correlation(spark, subscriptions):
    accounts = spark.createDataFrame([(10, True), (20, False)], "account_id long, churn_flag boolean")
    tickets = spark.createDataFrame([(10, 5.0, True), (20, 5.0, False)], "account_id long, satisfaction_score double, escalation_flag boolean")
    usage = spark.createDataFrame([(1, 1, D("2024-01-01"), "a", 3, 0), (2, 3, D("2024-01-01"), "b", 1, 0)], USAGE)
    got = {r.signal: (r.pairs, r.correlation) for r in engagement.churn_signal_correlations(accounts, subscriptions, usage, tickets).collect()}
    assert got == {
        "total_usage": (2, 1.0), "unique_features": (2, None), "errors": (2, None),
        "ticket_count": (2, None), "avg_sat": (2, None), "escalations": (2, 1.0),
    }


def test_cleaning_again_changes_nothing(spark, tmp_path):
    tables = read_tables(spark, data_dir("odd"))
    done = {r.table_name: r for r in cleaning.clean_tables(spark, tables, str(tmp_path / "clean")).collect()}
    assert all(r.rows_in == r.copies + r.orphans + r.kept for r in done.values())
    assert done["feature_usage"].copies and done["churn_events"].codes_changed and done["subscriptions"].orphans
    aside = spark.read.parquet(str(tmp_path / "clean" / "set_aside"))
    assert {r.table_name: r["count"] for r in aside.groupBy("table_name").count().collect()} == {n: r.orphans for n, r in done.items() if r.orphans}
    assert "account_id" in json.loads(aside.filter("table_name = 'subscriptions'").first().row)
    for name in cleaning.LINKS:  # the cleaned tables as a new set of exports
        cleaned = cleaning.read_cleaned(spark, str(tmp_path / "clean"), name, tables.as_dict()[name].schema).filter("status = 'kept'")
        cleaned.drop("status", "recoded").write.parquet(str(tmp_path / "again" / f"{name}.parquet"))
    again = cleaning.clean_tables(spark, read_tables(spark, str(tmp_path / "again")), str(tmp_path / "twice")).collect()
    assert all((r.copies, r.orphans, r.codes_changed, r.kept) == (0, 0, 0, done[r.table_name].kept) for r in again)
