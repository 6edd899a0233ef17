"""Row-level joins leave a key with many rows to adaptive execution."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnlens.operators import signals

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def test_a_skewed_partition_is_split(spark):
    # Made-up tickets: account 1 opened half of them.
    ids = F.col("id")
    tickets = spark.range(0, 60000, 1, 8).select(
        F.when(ids % 2 == 0, 1).otherwise(ids).alias("account_id"),
        ids.alias("ticket_id"),
        (ids % 5 + 1).cast("double").alias("satisfaction_score"),
    )
    accounts = spark.range(0, 60000).select(ids.alias("account_id"), (ids % 3 == 0).alias("churn_flag"))
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        scores = signals.satisfaction_scores(tickets, accounts)
        assert len(scores.collect()) == 60000
        assert "skew=true" in scores._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
