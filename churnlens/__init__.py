"""Subscription-retention analytics on Spark.

The package answers churn, cohort, engagement and revenue questions over five
tables of a subscription business (accounts, subscriptions, churn events,
feature usage and support tickets).  Everything is a lazy Spark DataFrame
plan:

* ``churnlens.sources``   -- typed loaders for CSV or Parquet exports, SQL views
* ``churnlens.functions`` -- column helpers (rounding rules, month keys, labels)
* ``churnlens.operators`` -- ``DataFrame -> DataFrame`` analytics operators
* ``churnlens.plans``     -- jobs that read a folder of tables and run operators
* ``churnlens.streaming`` -- Structured Streaming and incremental jobs
"""

AS_OF = "2025-01-01"
"""The day the business closes its books; open subscriptions end here."""

__all__ = ["AS_OF"]
