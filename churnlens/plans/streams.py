"""Streaming jobs over the exports in a folder.

Each job reads one export as a stream, runs until every available file is
processed (``availableNow``), and returns the table the stream wrote.
Outputs and checkpoints go under the shared folder; passing the same
``run_id`` again resumes that run from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources.schemas import SCHEMAS
from churnlens.sources.tables import table_path
from churnlens.sources.workspace import job_dir
from churnlens.streaming import aggregates, upsert, versions
from churnlens.streaming.sources import file_stream


def _run_complete(
    spark: SparkSession, base_dir: str, table: str, job: str, build, run_id: str | None, max_files: int | None
) -> DataFrame:
    root = job_dir(spark, job, run_id)
    out, checkpoint = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    stream = file_stream(spark, table_path(base_dir, table), SCHEMAS[table], max_files_per_trigger=max_files)
    result = build(stream)
    aggregates.start_complete(result, out, checkpoint).awaitTermination()
    return versions.read_before(spark, out, result.schema)


def usage_daily_stream(
    spark: SparkSession, base_dir: str, run_id: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Daily usage per feature from the usage log read as a stream."""
    return _run_complete(spark, base_dir, "feature_usage", "usage_daily_stream", aggregates.usage_daily, run_id, max_files)


def ticket_daily_stream(
    spark: SparkSession, base_dir: str, run_id: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Daily ticket counts per priority from tickets read as a stream."""
    return _run_complete(
        spark, base_dir, "support_tickets", "ticket_daily_stream", aggregates.ticket_daily, run_id, max_files
    )


def churn_events_stream_monthly(
    spark: SparkSession, base_dir: str, run_id: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Monthly distinct churn events per reason from events read as a stream."""
    return _run_complete(
        spark,
        base_dir,
        "churn_events",
        "churn_events_stream_monthly",
        aggregates.churn_events_monthly,
        run_id,
        max_files,
    )


def usage_summary_upsert(
    spark: SparkSession, base_dir: str, run_id: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep the per-subscription usage summary current from the usage log
    read as a stream of batches, and return the summary."""
    root = job_dir(spark, "usage_summary_upsert", run_id)
    table, checkpoint = os.path.join(root, "summary"), os.path.join(root, "checkpoint")
    stream = file_stream(
        spark, table_path(base_dir, "feature_usage"), SCHEMAS["feature_usage"], max_files_per_trigger=max_files
    )
    upsert.start_usage_summary(stream, table, checkpoint).awaitTermination()
    return upsert.read_summary(spark, table)
