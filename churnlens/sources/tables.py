"""The five tables of one data set, read from a folder of exports."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources import loaders


@dataclass(frozen=True)
class Tables:
    """Typed DataFrames of one data set.  ``subscriptions`` carries
    ``end_date_filled`` and ``duration_days``; ``accounts`` carries
    ``cohort_month``."""

    accounts: DataFrame
    subscriptions: DataFrame
    churn_events: DataFrame
    feature_usage: DataFrame
    support_tickets: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "accounts": self.accounts,
            "subscriptions": self.subscriptions,
            "churn_events": self.churn_events,
            "feature_usage": self.feature_usage,
            "support_tickets": self.support_tickets,
        }


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where the export of table ``name`` lies in ``base_dir``."""
    return os.path.join(base_dir, f"{name}.{fmt}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


def detect_format(spark: SparkSession, base_dir: str, name: str) -> str:
    """``parquet`` when ``<name>.parquet`` exists in ``base_dir``, else ``csv``
    when ``<name>.csv`` does; Parquet is preferred."""
    if not _exists(spark, table_path(base_dir, name, "parquet")) and _exists(
        spark, table_path(base_dir, name, "csv")
    ):
        return "csv"
    return "parquet"


def last_change(spark: SparkSession, base_dir: str) -> tuple[int, ...]:
    """When the export of each table in ``base_dir`` last changed, in
    milliseconds, and its size in bytes."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    out: list[int] = []
    for name in loaders.LOADERS:
        path = jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name, detect_format(spark, base_dir, name)))
        fs = path.getFileSystem(conf)
        out += [fs.getFileStatus(path).getModificationTime(), fs.getContentSummary(path).getLength()]
    return tuple(out)


def load_table(spark: SparkSession, base_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Load one named table of the data set in ``base_dir``; the export may
    be ``<name>.parquet`` or ``<name>.csv`` (a file or a folder of parts)."""
    kind = fmt or detect_format(spark, base_dir, name)
    return loaders.LOADERS[name](spark, table_path(base_dir, name, kind), kind)


def read_tables(spark: SparkSession, base_dir: str, fmt: str | None = None) -> Tables:
    """Load all five tables of the data set in ``base_dir``.

    Nothing is read until an action runs; each query then scans only the
    columns and row groups it needs.
    """
    return Tables(**{name: load_table(spark, base_dir, name, fmt) for name in loaders.LOADERS})
