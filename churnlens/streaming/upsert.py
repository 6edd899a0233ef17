"""A per-subscription usage summary kept current batch by batch.

Each micro-batch of new usage rows is summed up by subscription and merged
into the summary, which is written as a new version of its table
(:mod:`churnlens.streaming.versions`).  The folders of the table record which
batches were applied; a replayed one changes nothing.  Copies of a usage row
are dropped by the stream's own de-duplication state, so a ``usage_id`` seen in
any earlier batch adds nothing.

The summary keeps the names of the features used, at most as many as the
product has, so that later batches can add to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnlens.streaming import versions

SUMMARY = T.StructType(
    [
        T.StructField("subscription_id", T.LongType()),
        T.StructField("total_usage", T.LongType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("errors", T.LongType()),
        T.StructField("last_usage_date", T.DateType()),
    ]
)
"""The stored table: one row per subscription."""


def applied_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches applied to the summary at ``table``."""
    return sorted(versions.written(spark, table))


def read_summary(spark: SparkSession, table: str) -> DataFrame:
    """The summary as of the last batch: ``subscription_id, total_usage,
    unique_features, errors, last_usage_date``."""
    return versions.read_before(spark, table, SUMMARY).select(
        "subscription_id", "total_usage", F.size("features").cast("long").alias("unique_features"), "errors", "last_usage_date"
    )


def _summed(rows: DataFrame, features) -> DataFrame:
    return rows.groupBy("subscription_id").agg(
        F.sum("total_usage").cast("long").alias("total_usage"), features.alias("features"),
        F.sum("errors").cast("long").alias("errors"), F.max("last_usage_date").alias("last_usage_date"),
    )


def merge_batch(spark: SparkSession, table: str, rows: DataFrame, batch_id: int) -> bool:
    """Merge one batch of distinct new usage rows into the summary; False,
    changing nothing, when the batch was applied before."""
    new = rows.select(
        "subscription_id", F.col("usage_count").alias("total_usage"), "feature_name", F.col("error_count").alias("errors"),
        F.col("usage_date").alias("last_usage_date"),
    )
    # The batch is reduced by itself, so a busy subscription adds one row.
    both = versions.read_before(spark, table, SUMMARY, batch_id).unionByName(_summed(new, F.collect_set("feature_name")))
    merged = _summed(both, F.array_distinct(F.flatten(F.collect_list("features"))))
    return versions.write_batch(spark, table, batch_id, merged)


def start_usage_summary(usage_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the summary at ``table`` current from a stream of usage rows.

    The stream's de-duplication on ``usage_id`` keeps every id seen, in the
    checkpointed state store, so a copy arriving in a later batch is
    dropped before the merge.
    """
    spark = usage_stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table, batch, batch_id)

    writer = usage_stream.dropDuplicates(["usage_id"]).writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
