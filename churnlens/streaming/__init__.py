"""Structured Streaming jobs and the incremental usage summary."""

from churnlens.streaming.aggregates import (
    churn_events_monthly,
    on_time_usage,
    start_complete,
    ticket_daily,
    usage_daily,
)
from churnlens.streaming.sources import file_stream
from churnlens.streaming.upsert import merge_batch, read_summary, start_usage_summary

__all__ = [
    "churn_events_monthly",
    "file_stream",
    "merge_batch",
    "on_time_usage",
    "read_summary",
    "start_complete",
    "start_usage_summary",
    "ticket_daily",
    "usage_daily",
]
