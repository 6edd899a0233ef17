"""Signup cohorts: sizes, churned counts, retention and activity curves.

A cohort is the first day of the account's signup month; accounts with a
NULL signup date belong to none.

Two ways of counting churned accounts exist:

* ``rows`` -- a flagged account counts once per churn event row it has, and
  at least once.  This is the dashboard's headline count, so churned
  can exceed the cohort size and retention can fall below zero.
* ``accounts`` -- each flagged account counts once, so rates stay within
  0..100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens import AS_OF
from churnlens.functions.columns import flag_count, month_label, month_start
from churnlens.functions.rounding import round_half_even, round_half_up

COUNT_MODES = ("rows", "accounts")


def _cohort_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.filter(F.col("signup_date").isNotNull()).withColumn(
        "cohort_month", month_start("signup_date")
    )


def _event_weights(events: DataFrame) -> DataFrame:
    """Churn event rows per account id, computed before the join so that an
    account with many events arrives as a single row."""
    return events.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_events"))


def _sizes(accounts: DataFrame) -> DataFrame:
    return _cohort_accounts(accounts).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))


def cohort_sizes(accounts: DataFrame) -> DataFrame:
    """Account rows per signup month, ascending."""
    return _sizes(accounts).orderBy("cohort_month")


def events_by_churn_month(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Churn events left-matched to accounts and counted by churn month.

    An event with no matching account counts once; one with several
    matching account rows counts once per match.  Both sides are reduced to
    counts per key first, and the join multiplies the counts.
    """
    per_key = events.filter(F.col("churn_date").isNotNull()).groupBy(
        "account_id", month_start("churn_date").alias("churn_month")
    ).agg(F.count(F.lit(1)).alias("n_events"))
    matches = accounts.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_accounts"))
    return (
        per_key.join(matches, "account_id", "left")
        .groupBy("churn_month")
        .agg(F.sum(F.col("n_events") * F.coalesce(F.col("n_accounts"), F.lit(1))).cast("long").alias("events"))
        .orderBy("churn_month")
    )


def _churn_weight(mode: str):
    if mode == "rows":
        return F.when(F.col("churn_flag").eqNullSafe(True), F.coalesce(F.col("n_events"), F.lit(1))).otherwise(0)
    if mode == "accounts":
        return F.when(F.col("churn_flag").eqNullSafe(True), F.lit(1)).otherwise(0)
    raise ValueError(f"count_mode must be one of {COUNT_MODES}")


def cohort_churned(accounts: DataFrame, events: DataFrame, count_mode: str = "rows") -> DataFrame:
    """Churned count per cohort, over cohorts holding a flagged account."""
    flagged = _cohort_accounts(accounts).filter(F.col("churn_flag").eqNullSafe(True))
    if count_mode == "rows":
        flagged = flagged.join(_event_weights(events), "account_id", "left")
    return (
        flagged.groupBy("cohort_month")
        .agg(F.sum(_churn_weight(count_mode)).cast("long").alias("churned"))
        .orderBy("cohort_month")
    )


def cohort_retention(
    accounts: DataFrame, events: DataFrame | None = None, count_mode: str = "rows"
) -> DataFrame:
    """Retention and churn rate per signup cohort.

    ``retention_rate = RE1((1 - churned/cohort_size) * 100)`` and
    ``churn_rate = RE1(churned/cohort_size * 100)``, each rounded alone to one
    place with halves to even.  Sizes and churned counts come from one
    aggregate over accounts joined to per-account event counts.
    """
    base = _cohort_accounts(accounts)
    if count_mode == "rows":
        if events is None:
            raise ValueError("count_mode 'rows' needs the churn events")
        base = base.join(_event_weights(events), "account_id", "left")
    grouped = base.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.sum(_churn_weight(count_mode)).cast("long").alias("churned"),
    )
    share = F.col("churned").cast("double") / F.col("cohort_size").cast("double")
    return grouped.select(
        "cohort_month",
        "cohort_size",
        "churned",
        round_half_even((F.lit(1.0) - share) * 100, 1).alias("retention_rate"),
        round_half_even(share * 100, 1).alias("churn_rate"),
        month_label("cohort_month").alias("cohort_str"),
    ).orderBy("cohort_month")


def cohort_retention_accounts(accounts: DataFrame) -> DataFrame:
    """Retention per cohort counting each flagged account once."""
    return cohort_retention(accounts, None, "accounts")


def recent_cohorts(cohorts: DataFrame, n: int = 18) -> DataFrame:
    """The ``n`` latest cohort rows present (not calendar months), ascending.
    The limit is the feature: it feeds the trend chart."""
    return cohorts.orderBy(F.desc("cohort_month")).limit(n).orderBy("cohort_month")


def cohort_series(cohorts: DataFrame, recent: DataFrame) -> DataFrame:
    """Long-form series for the cohort charts: the two rates over the recent
    cohorts, size and churned over all cohorts."""
    rates = recent.select(
        "cohort_str", F.col("retention_rate").cast("double"), F.col("churn_rate").cast("double")
    ).unpivot(["cohort_str"], ["retention_rate", "churn_rate"], "metric", "value")
    sizes = cohorts.select(
        "cohort_str",
        F.col("cohort_size").cast("double").alias("cohort_size"),
        F.col("churned").cast("double").alias("churned"),
    ).unpivot(["cohort_str"], ["cohort_size", "churned"], "metric", "value")
    return rates.unionByName(sizes)


def cohort_detail(cohorts: DataFrame) -> DataFrame:
    """The cohort table as shown on the page, with display headings."""
    return cohorts.select(
        F.col("cohort_str").alias("Cohort Month"),
        F.col("cohort_size").alias("New Accounts"),
        F.col("churned").alias("Churned"),
        F.col("retention_rate").alias("Retention %"),
        F.col("churn_rate").alias("Churn %"),
    )


def target_checks(
    accounts: DataFrame, cohorts: DataFrame, max_churn: float = 15.0, min_retention: float = 80.0
) -> DataFrame:
    """Overall churn against its ceiling and each cohort's retention against
    its floor.  The overall rate is unrounded and 0 on no accounts."""
    overall = accounts.agg(
        F.coalesce(
            F.try_divide(flag_count("churn_flag") * 100.0, F.count(F.lit(1)).cast("double")),
            F.lit(0.0),
        ).alias("value")
    ).select(
        F.lit("overall_churn_rate").alias("metric"),
        F.lit("all").alias("subject"),
        F.col("value").cast("double").alias("value"),
        F.lit(float(max_churn)).alias("target"),
        (F.col("value") < F.lit(float(max_churn))).alias("met"),
    )
    per_cohort = cohorts.select(
        F.lit("cohort_retention").alias("metric"),
        F.col("cohort_str").alias("subject"),
        F.col("retention_rate").cast("double").alias("value"),
        F.lit(float(min_retention)).alias("target"),
        (F.col("retention_rate") >= F.lit(float(min_retention))).alias("met"),
    )
    return overall.unionByName(per_cohort)


def _months_between_dates(first, last):
    """First-of-month dates from ``first`` to ``last`` inclusive."""
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def cohort_activity_matrix(
    accounts: DataFrame,
    subscriptions: DataFrame,
    last_month: str = "2024-12-01",
    as_of: str = AS_OF,
) -> DataFrame:
    """Accounts of each cohort with a subscription active in each month
    since signup, through ``last_month``; months with none are present as 0.

    A subscription covers a month when its span from ``start_date`` to
    ``end_date`` (``as_of`` when open) overlaps the month, ends included;
    reversed spans cover nothing.  Each subscription expands to the months
    it covers, clipped to the end of the report window, and the pairs are made
    distinct per account before they are joined to the accounts, so an
    account with many subscriptions reaches the join as at most one row per
    month.
    """
    end = F.coalesce(F.col("end_date"), F.lit(as_of).cast("date"))
    last = F.lit(last_month).cast("date")
    spans = subscriptions.select(
        "account_id",
        month_start("start_date").alias("first"),
        F.least(month_start(end), last).alias("last"),
        (F.col("start_date") <= end).alias("ordered"),
    ).filter(F.col("ordered") & (F.col("first") <= F.col("last")))
    active = (
        spans.select("account_id", F.explode(_months_between_dates(F.col("first"), F.col("last"))).alias("month"))
        .distinct()
    )
    cohorts = _cohort_accounts(accounts).select("account_id", "cohort_month")
    counts = (
        active.join(cohorts, "account_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "month")
        # Pairs are distinct and account ids are unique in accounts, so a
        # row count is the distinct account count, without a second shuffle.
        .agg(F.count(F.lit(1)).alias("active_accounts"))
    )
    sizes = _sizes(accounts).filter(F.col("cohort_month") <= last)
    grid = sizes.select(
        "cohort_month",
        "cohort_size",
        F.explode(_months_between_dates(F.col("cohort_month"), last)).alias("month"),
    )
    return (
        grid.join(counts, ["cohort_month", "month"], "left")
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since_signup"),
            "month",
            "cohort_size",
            F.coalesce(F.col("active_accounts"), F.lit(0)).cast("long").alias("active_accounts"),
        )
        .withColumn(
            "retention_pct",
            round_half_up(F.col("active_accounts") * 100.0 / F.col("cohort_size"), 1),
        )
        .orderBy("cohort_month", "months_since_signup")
    )
