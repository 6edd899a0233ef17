"""Streaming aggregates over the usage log, tickets and churn events.

Each function turns a streaming DataFrame into a streaming aggregate; the
``run_*`` helpers start the query, write the whole current result to a
table after every micro-batch and keep offsets and state in a checkpoint
folder, so a stopped query resumes without loss or double counting.

What the state holds:

* copies of usage rows and churn events are told by their ids.  Files may
  arrive in any order, so the ids are kept for the life of the query; use the
  RocksDB state store provider, which keeps them on disk, for large runs;
* the aggregates themselves are keyed by day or month and a label, so their
  state grows with the calendar, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.columns import month_start
from churnlens.streaming.versions import write_batch

LATENESS = "7 days"
"""A usage row counts only when logged at most this long after its day starts."""


def on_time_usage(usage: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Usage rows logged no later than ``lateness`` after the start of their
    usage day.  The rule looks only at the row, so it does not depend on
    when the row arrives."""
    deadline = F.col("usage_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {lateness}")
    return usage.filter(F.col("logged_at") <= deadline)


def usage_daily(usage: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Daily rows, uses and errors per feature from on-time rows, each
    ``usage_id`` counted once, whatever order the rows arrive in."""
    deduped = on_time_usage(usage, lateness).dropDuplicates(["usage_id"])
    return deduped.groupBy("usage_date", "feature_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("usage_count").alias("usage_count"),
        F.sum("error_count").alias("error_count"),
    )


def ticket_daily(tickets: DataFrame) -> DataFrame:
    """Tickets, escalations and mean satisfaction per submission day and
    priority."""
    return tickets.groupBy(F.col("submitted_at").cast("date").alias("day"), "priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("escalation_flag").eqNullSafe(True)).alias("escalations"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
    )


def churn_events_monthly(events: DataFrame) -> DataFrame:
    """Distinct churn events per month and reason code; a re-delivered
    event counts once, whatever order the events arrive in."""
    return (
        events.dropDuplicates(["churn_event_id"])
        .groupBy(month_start("churn_date").alias("month"), "reason_code")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def start_complete(
    aggregate: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, writing the full result as
    a new version of the table at ``table_path`` after every micro-batch."""
    spark = aggregate.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(spark, table_path, batch_id, batch)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
