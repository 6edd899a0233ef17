"""Expose prepared tables to SQL by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a temporary view under its key, so any
    ``spark.sql`` statement can refer to the tables by name.  Returns the
    registered names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """Register ``tables`` and run one SQL statement over them."""
    register_views(spark, tables)
    return spark.sql(statement)
