"""Typed loading of CSV and Parquet exports."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from churnlens.sources import loaders, schemas
from churnlens.sources.tables import load_table
from tests.conftest import data_dir

# A made-up churn events export: columns out of order, one extra column,
# missing-value tokens, a quoted line break and booleans in mixed case.
EVENTS_CSV = """extra,reason_code,account_id,churn_event_id,churn_date,refund_amount_usd,preceding_upgrade_flag,preceding_downgrade_flag,is_reactivation,feedback_text
x,features,11,1,2024-03-15,12.50,True,false,FALSE,"too slow,
and missing exports"
y,NA,12,2,2024-04-01,0,true,False,true,N/A
z, pricing ,,3,null,NaN,,TRUE,false,"Grüße aus Köln"
"""

TICKETS_CSV = """ticket_id,account_id,submitted_at,closed_at,resolution_time_hours,priority,first_response_time_minutes,satisfaction_score,escalation_flag
1,5,2024-02-01 09:00:00,2024-02-02 09:00:00.250000,24.0,high,15,4,False
2,5,2024-02-03 10:30:00.5,,,low,,4.0,True
"""


def _write(tmp_path, name, text):
    path = os.path.join(tmp_path, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_binds_by_name_and_parses_tokens(spark, tmp_path):
    path = _write(tmp_path, "churn_events.csv", EVENTS_CSV)
    df = loaders.load_churn_events(spark, path)
    assert df.columns == [f.name for f in schemas.CHURN_EVENTS.fields]
    got = sorted(df.collect(), key=lambda r: r.churn_event_id)
    assert got[0].feedback_text == "too slow,\nand missing exports"
    assert got[0].refund_amount_usd == Decimal("12.50")
    assert (got[0].preceding_upgrade_flag, got[0].preceding_downgrade_flag, got[0].is_reactivation) == (True, False, False)
    assert got[1].reason_code is None and got[1].feedback_text is None
    assert got[2].reason_code == " pricing "
    assert got[2].account_id is None and got[2].churn_date is None and got[2].refund_amount_usd is None
    assert got[2].feedback_text == "Grüße aus Köln"
    assert got[0].churn_date == dt.date(2024, 3, 15)


def test_csv_timestamps_and_scores(spark, tmp_path):
    path = _write(tmp_path, "support_tickets.csv", TICKETS_CSV)
    got = sorted(loaders.load_support_tickets(spark, path).collect(), key=lambda r: r.ticket_id)
    assert got[0].closed_at == dt.datetime(2024, 2, 2, 9, 0, 0, 250000)
    assert got[1].submitted_at == dt.datetime(2024, 2, 3, 10, 30, 0, 500000)
    assert got[0].satisfaction_score == 4.0 and got[1].satisfaction_score == 4.0
    assert got[1].closed_at is None and got[1].first_response_time_minutes is None


@pytest.mark.parametrize(
    "bad",
    [
        "2024-13-45",  # impossible date
        "15/03/2024",  # wrong date layout
    ],
)
def test_malformed_value_fails_the_job(spark, tmp_path, bad):
    text = EVENTS_CSV.replace("2024-04-01", bad)
    path = _write(tmp_path, f"bad_{abs(hash(bad))}.csv", text)
    df = loaders.load_churn_events(spark, path)
    with pytest.raises(Exception, match="malformed"):
        df.collect()


def test_malformed_boolean_and_integer_fail(spark, tmp_path):
    for i, (old, new) in enumerate([(",True,false,FALSE,", ",yes,false,FALSE,"), (",11,1,", ",11.5,1,")]):
        path = _write(tmp_path, f"bad{i}.csv", EVENTS_CSV.replace(old, new, 1))
        with pytest.raises(Exception, match="malformed"):
            loaders.load_churn_events(spark, path).collect()


def test_missing_column_is_an_error(spark, tmp_path):
    text = "\n".join(",".join(line.split(",")[1:]) for line in TICKETS_CSV.splitlines())
    path = _write(tmp_path, "no_id.csv", text)
    with pytest.raises(ValueError, match="ticket_id"):
        loaders.load_support_tickets(spark, path)


@pytest.mark.parametrize("table", ["accounts", "subscriptions", "churn_events", "feature_usage", "support_tickets"])
def test_csv_round_trip_of_every_table(spark, tmp_path, table):
    """Writing a table as CSV (shuffled columns) and loading it back gives
    exactly the rows loaded from Parquet, repeats included."""
    folder = data_dir("odd")
    parquet = load_table(spark, folder, table)
    raw = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    cols = list(reversed(raw.columns))
    out = os.path.join(tmp_path, f"{table}.csv")
    (
        raw.select(*cols)
        .write.option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(out)
    )
    back = loaders.LOADERS[table](spark, out, "csv")
    assert back.columns == parquet.columns
    assert back.exceptAll(parquet).count() == 0
    assert parquet.exceptAll(back).count() == 0


def test_parquet_binding_ignores_extra_and_reorders(spark, tmp_path):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "accounts.parquet"))
    path = os.path.join(tmp_path, "accounts_extra.parquet")
    src.selectExpr("'x' AS extra", *reversed(src.columns)).write.parquet(path)
    df = loaders.load_accounts(spark, path)
    assert df.columns == [f.name for f in schemas.ACCOUNTS.fields] + ["cohort_month"]
    assert df.count() == src.count()


def test_jobs_read_a_folder_of_csv_exports(spark, tmp_path):
    from churnlens.plans import churn as churn_jobs

    folder = data_dir("sf0.001")
    csv_dir = str(tmp_path / "csv_exports")
    raw = spark.read.parquet(os.path.join(folder, "accounts.parquet"))
    raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(os.path.join(csv_dir, "accounts.csv"))
    from_csv = churn_jobs.churn_by_plan(spark, csv_dir)
    from_parquet = churn_jobs.churn_by_plan(spark, folder)
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())
