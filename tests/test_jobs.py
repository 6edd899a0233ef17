"""Jobs that write: typed tables, the de-duplicated log and resumable streams."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from churnlens.operators.quality import usage_dedup
from churnlens.plans import loading, streams
from churnlens.sources.tables import load_table
from tests.conftest import data_dir


def test_load_jobs_write_every_row_typed(spark):
    folder = data_dir("odd")
    for name, job in [
        ("accounts", loading.load_accounts),
        ("churn_events", loading.load_churn_events),
        ("subscriptions", loading.load_subscriptions),
    ]:
        written = job(spark, folder)
        source = load_table(spark, folder, name)
        assert written.schema == source.schema or [f.name for f in written.schema] == source.columns
        assert written.exceptAll(source).count() == 0 and source.exceptAll(written).count() == 0


def test_dedup_law(spark):
    folder = data_dir("odd")
    once = loading.usage_dedup(spark, folder)
    ids = load_table(spark, folder, "feature_usage").select("usage_id").distinct().count()
    assert once.count() == ids
    assert once.select("usage_id").distinct().count() == ids
    twice = usage_dedup(once)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_stream_job_resumes_with_its_run_id(spark):
    folder = data_dir("sf0.001")
    run = uuid.uuid4().hex
    first = streams.ticket_daily_stream(spark, folder, run_id=run)
    again = streams.ticket_daily_stream(spark, folder, run_id=run)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
    total = again.agg(F.sum("tickets")).collect()[0][0]
    assert total == load_table(spark, folder, "support_tickets").count()


def test_dashboard_refresh_holds_every_dataset(spark):
    import json

    from churnlens.plans import churn, cohorts, dashboard, revenue, signals

    folder = data_dir("sf0.01")
    rows: dict = {}
    for r in dashboard.dashboard_refresh(spark, folder).collect():
        rows.setdefault(r.dataset, []).append(json.loads(r.row))
    assert len(rows) == 23
    singles = {
        "churn_reasons": churn.churn_reasons,
        "churn_by_plan": churn.churn_by_plan,
        "monthly_churn": churn.monthly_churn,
        "days_to_churn_histogram": churn.days_to_churn_histogram,
        "cohort_series": cohorts.cohort_series,
        "target_checks": cohorts.target_checks,
        "support_status_metrics": signals.support_status_metrics,
        "satisfaction_histogram": signals.satisfaction_histogram,
        "revenue_kpis": revenue.revenue_kpis,
        "mrr_by_plan_status": revenue.mrr_by_plan_status,
        "key_findings": dashboard.key_findings,
    }
    for name, job in singles.items():
        want = sorted(json.dumps(json.loads(s), sort_keys=True) for s in job(spark, folder).toJSON().collect())
        got = sorted(json.dumps(r, sort_keys=True) for r in rows[name])
        assert got == want, name


def test_filters_change_only_the_account_cards(spark):
    from churnlens.plans import dashboard

    folder = data_dir("sf0.001")
    everything = {tuple(r) for r in dashboard.dashboard_refresh(spark, folder).collect()}
    filtered = {tuple(r) for r in dashboard.dashboard_refresh(spark, folder, plans=["Pro"]).collect()}
    assert {name for name, _ in everything ^ filtered} == {"header_kpis"}


def test_reports_share_one_training_until_the_data_change(spark, tmp_path):
    from churnlens.plans import models
    from churnlens.sources.tables import read_tables

    for name, table in read_tables(spark, data_dir("sf0.001")).as_dict().items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    first = models.fit_churn_risk(spark, str(tmp_path))
    assert models.fit_churn_risk(spark, str(tmp_path)) is first
    load_table(spark, data_dir("sf0.001"), "support_tickets").write.mode("append").parquet(str(tmp_path / "support_tickets.parquet"))
    assert models.fit_churn_risk(spark, str(tmp_path)) is not first
