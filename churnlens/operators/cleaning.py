"""Cleaned copies of the five tables: no re-delivered rows, unified codes, and
rows without a parent set aside.

Tables are cleaned in order of their links, so usage of a subscription that
was set aside is set aside too.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.columns import flag_count
from churnlens.functions.partitions import spread
from churnlens.sources.tables import Tables

#: Each table's id, the column that names its parent row, and the parent table.
LINKS = {
    "accounts": ("account_id", None, None),
    "subscriptions": ("subscription_id", "account_id", "accounts"),
    "churn_events": ("churn_event_id", "account_id", "accounts"),
    "feature_usage": ("usage_id", "subscription_id", "subscriptions"),
    "support_tickets": ("ticket_id", "account_id", "accounts"),
}


def _codes(table: str) -> dict[str, Column]:
    """The columns of ``table`` that hold codes, in their unified form."""
    return {
        "accounts": {"country": F.upper(F.trim("country"))},
        "churn_events": {"reason_code": F.lower(F.trim("reason_code"))},
    }.get(table, {})


def without_copies(rows: DataFrame, own_id: str) -> DataFrame:
    """One row per ``own_id``.  Nearly all ids differ, so rows are shuffled as
    they are: looking for copies before that would sort whole input files."""
    return spread(rows, own_id).dropDuplicates([own_id])


def read_cleaned(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    """The rows of ``table`` that :func:`clean_tables` wrote to ``folder``, in
    the ``schema`` it was given, with ``status`` (``kept``, or why it was set
    aside) and ``recoded``, whether a code was changed."""
    marks = [T.StructField("status", T.StringType()), T.StructField("recoded", T.BooleanType())]
    return spark.read.schema(T.StructType([*schema, *marks])).parquet(os.path.join(folder, table))


def clean_tables(spark: SparkSession, tables: Tables, folder: str) -> DataFrame:
    """Write the cleaned tables under ``folder`` and count what was done:
    ``table_name, rows_in, copies, orphans, kept, codes_changed``.

    Rows with equal ids are copies, of which one stays.  A row whose parent is
    missing, or set aside itself, goes to the table ``set_aside`` with its
    table and reason, as JSON.  Nothing else is dropped.
    """
    given, counts, aside = tables.as_dict(), [], []
    for table, (own_id, parent_id, parent) in LINKS.items():
        once = without_copies(given[table], own_id)
        status = F.lit("kept")
        if parent:
            parents = read_cleaned(spark, folder, parent, given[parent].schema).filter("status = 'kept'")
            parents = parents.select(F.col(parent_id).alias("parent_id"))
            once = once.join(parents, F.col(parent_id) == F.col("parent_id"), "left")
            status = F.when(F.col("parent_id").isNull(), f"missing {parent_id}").otherwise("kept")
        codes = _codes(table)
        recoded = F.lit(False)
        for name, code in codes.items():
            recoded |= F.col(name) != code
        once.withColumns({"status": status, "recoded": F.coalesce(recoded, F.lit(False))}).withColumns(codes).select(
            *given[table].columns, "status", "recoded"
        ).write.partitionBy("status", "recoded").parquet(os.path.join(folder, table))
        written = read_cleaned(spark, folder, table, given[table].schema)
        kept = F.col("status") == "kept"
        found = written.agg(
            F.count("*").alias("rows"), flag_count(kept).alias("kept"), flag_count(kept & F.col("recoded")).alias("recoded")
        ).first()
        rows_in = given[table].count()
        counts.append((table, rows_in, rows_in - found["rows"], found["rows"] - found["kept"], found["kept"], found["recoded"]))
        row = F.to_json(F.struct(*given[table].columns))
        aside.append(written.filter(~kept).select(F.lit(table).alias("table_name"), F.col("status").alias("reason"), row.alias("row")))
    rows = aside[0]
    for more in aside[1:]:
        rows = rows.unionByName(more)
    rows.write.parquet(os.path.join(folder, "set_aside"))
    return spark.createDataFrame(
        counts, "table_name string, rows_in bigint, copies bigint, orphans bigint, kept bigint, codes_changed bigint"
    )
