"""Load jobs: read a raw export, parse it to the fixed schema and write the
typed table to the shared folder, then read that table back.

Writing the typed table both materialises every parsed column -- so a
malformed value fails the job -- and cuts the lineage to the raw export.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.quality import usage_dedup as dedup
from churnlens.sources.loaders import write_typed
from churnlens.sources.tables import load_table
from churnlens.sources.workspace import job_dir


def load_and_write(
    spark: SparkSession, base_dir: str, name: str, out_dir: str | None = None, fmt: str | None = None
) -> DataFrame:
    """Load table ``name`` from ``base_dir``, write it typed under
    ``out_dir`` (a new folder under the shared folder by default) and return
    the written table.  The export may be CSV or Parquet, whichever is there,
    unless ``fmt`` names one."""
    target = os.path.join(out_dir or job_dir(spark, f"load_{name}"), name)
    write_typed(load_table(spark, base_dir, name, fmt), target)
    return spark.read.parquet(target)


def load_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed accounts with the signup cohort month."""
    return load_and_write(spark, base_dir, "accounts")


def load_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed subscriptions with filled end date and duration."""
    return load_and_write(spark, base_dir, "subscriptions")


def load_churn_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed churn events, every row kept."""
    return load_and_write(spark, base_dir, "churn_events")


def load_feature_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed feature usage log, every row kept."""
    return load_and_write(spark, base_dir, "feature_usage")


def load_support_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed support tickets."""
    return load_and_write(spark, base_dir, "support_tickets")


def usage_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the usage log with re-delivered copies removed and return it."""
    target = os.path.join(out_dir or job_dir(spark, "usage_dedup"), "feature_usage")
    write_typed(dedup(load_table(spark, base_dir, "feature_usage")), target)
    return spark.read.parquet(target)
