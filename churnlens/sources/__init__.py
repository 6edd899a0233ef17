"""Readers of the raw exports and SQL views over prepared tables."""

from churnlens.sources.loaders import (
    add_durations,
    load_accounts,
    load_churn_events,
    load_feature_usage,
    load_subscriptions,
    load_support_tickets,
    read_export,
    write_typed,
)
from churnlens.sources.schemas import SCHEMAS, TABLE_NAMES
from churnlens.sources.tables import Tables, load_table, read_tables, table_path
from churnlens.sources.views import register_views, run_sql

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "Tables",
    "add_durations",
    "load_accounts",
    "load_churn_events",
    "load_feature_usage",
    "load_subscriptions",
    "load_support_tickets",
    "load_table",
    "read_export",
    "read_tables",
    "register_views",
    "run_sql",
    "table_path",
    "write_typed",
]
