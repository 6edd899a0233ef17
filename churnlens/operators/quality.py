"""Data-quality checks: the dirty conditions that silently change the
dashboard's numbers.

Orphan counts first reduce the child table to its distinct parent keys, so a
parent that owns a large share of the rows is a single row in the anti join.
Orphan rows come from one anti join per child table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens import AS_OF
from churnlens.sources.tables import Tables

PARENTS = (
    ("subscriptions", "subscription_id", "account_id", "accounts", "account_id"),
    ("churn_events", "churn_event_id", "account_id", "accounts", "account_id"),
    ("feature_usage", "usage_id", "subscription_id", "subscriptions", "subscription_id"),
    ("support_tickets", "ticket_id", "account_id", "accounts", "account_id"),
)
"""(child table, its row id, its parent key, parent table, parent key)."""


def _missing_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct child keys, with their row counts, that are NULL or absent
    from the parent."""
    keys = child.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(parent_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return keys.join(parents, key, "left_anti")


def orphan_rows(tables: Tables) -> DataFrame:
    """Child rows whose parent is missing: ``table_name, row_id, parent_id``,
    one row per child table and distinct row id."""
    t = tables.as_dict()
    out = None
    for child, row_id, key, parent, parent_key in PARENTS:
        parents = t[parent].select(F.col(parent_key).alias(key)).filter(F.col(key).isNotNull())
        orphans = t[child].join(parents, key, "left_anti")
        part = (
            orphans.select(
                F.lit(child).alias("table_name"),
                F.col(row_id).cast("long").alias("row_id"),
                F.col(key).cast("long").alias("parent_id"),
            )
            .distinct()
        )
        out = part if out is None else out.unionByName(part)
    return out


def _check(table: str, check: str, counted: DataFrame, column: str = "bad_rows") -> DataFrame:
    return counted.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.coalesce(F.col(column), F.lit(0)).cast("long").alias("bad_rows"),
    )


def _count_where(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias("bad_rows"))


COPY_KEYS = {"churn_events": "churn_event_id", "feature_usage": "usage_id"}
"""Ids whose equal rows are copies of one row: distinct rows are distinct ids."""


def _repeated(df: DataFrame, key: str) -> DataFrame:
    """Rows minus distinct rows.  Rows sharing ``key`` are copies, so the
    distinct rows are the distinct keys; only the key column is shuffled,
    and a group of many copies collapses map-side."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.sum(F.col("n") - 1).alias("bad_rows"))


def input_quality_checks(tables: Tables, as_of: str = AS_OF) -> DataFrame:
    """Twelve counts, always all present, 0 when clean."""
    t = tables.as_dict()
    checks = []
    for child, _row_id, key, parent, parent_key in PARENTS:
        missing = _missing_keys(t[child], key, t[parent], parent_key).agg(F.sum("n").alias("bad_rows"))
        name = "orphan_subscription" if parent == "subscriptions" else "orphan_account"
        checks.append(_check(child, name, missing))

    events = t["churn_events"].groupBy("account_id", "churn_date").agg(F.count(F.lit(1)).alias("n"))
    signups = t["accounts"].select("account_id", "signup_date")
    early = (
        events.join(signups, "account_id")
        .agg(F.sum(F.when(F.col("churn_date") < F.col("signup_date"), F.col("n"))).alias("bad_rows"))
    )
    checks.append(_check("churn_events", "event_before_signup", early))

    subs = t["subscriptions"]
    checks.append(_check("subscriptions", "end_before_start", _count_where(subs, F.col("end_date") < F.col("start_date"))))
    checks.append(
        _check("subscriptions", "start_after_as_of", _count_where(subs, F.col("start_date") > F.lit(as_of).cast("date")))
    )
    for name, key in COPY_KEYS.items():
        checks.append(_check(name, "repeated_row", _repeated(t[name], key)))

    checks.append(_check("accounts", "null_churn_flag", _count_where(t["accounts"], F.col("churn_flag").isNull())))

    used = t["feature_usage"].select("subscription_id").filter(F.col("subscription_id").isNotNull()).distinct()
    idle = subs.join(used, "subscription_id", "left_anti").agg(F.count(F.lit(1)).alias("bad_rows"))
    checks.append(_check("subscriptions", "without_usage", idle))

    ticketed = t["support_tickets"].select("account_id").filter(F.col("account_id").isNotNull()).distinct()
    quiet = t["accounts"].join(ticketed, "account_id", "left_anti").agg(F.count(F.lit(1)).alias("bad_rows"))
    checks.append(_check("accounts", "without_tickets", quiet))

    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def usage_dedup(usage: DataFrame) -> DataFrame:
    """One row per distinct ``usage_id``.  Rows sharing an id are copies in
    every column, so the whole rows are made distinct, which needs no sort.
    A group of many copies collapses before the shuffle."""
    return usage.distinct()
