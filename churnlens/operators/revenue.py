"""Recurring revenue: totals by churn status, monthly active revenue and the
month-over-month revenue bridge.

Money stays DECIMAL through every sum, so totals are exact to the cent and
do not depend on partitioning; means are the exact sum divided by the count
of non-NULL amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import AS_OF
from churnlens.functions.columns import duration_days, money_mean, month_start, status_label
from churnlens.functions.rounding import round_half_up

REPORT_FIRST_MONTH = "2023-01-01"
REPORT_LAST_MONTH = "2024-12-01"


def _with_duration(subscriptions: DataFrame, as_of: str) -> DataFrame:
    if "duration_days" in subscriptions.columns:
        return subscriptions
    filled = F.coalesce(F.col("end_date"), F.lit(as_of).cast("date"))
    return subscriptions.withColumn("duration_days", duration_days("start_date", filled))


def revenue_by_status(subscriptions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Mean and total MRR and mean lifetime in days per subscription flag,
    each rounded to a whole number with halves away from zero, over every
    subscription row whatever its dates."""
    subs = _with_duration(subscriptions, as_of)
    return (
        subs.groupBy("churn_flag")
        .agg(
            round_half_up(money_mean("mrr_amount"), 0).alias("avg_mrr"),
            round_half_up(F.sum("mrr_amount").cast("double"), 0).alias("total_mrr"),
            round_half_up(F.avg("duration_days"), 0).alias("avg_lifetime_days"),
        )
        .orderBy(F.asc_nulls_last("churn_flag"))
    )


def revenue_kpis(revenue: DataFrame) -> DataFrame:
    """The four revenue cards as one row; a missing status or a NULL value
    gives 0 and the NULL-flag row is ignored."""
    flag = F.col("churn_flag")

    def pick(want: bool, col: str):
        return F.coalesce(F.max(F.when(flag.eqNullSafe(want), F.col(col))), F.lit(0.0)).cast("double")

    return revenue.agg(
        pick(False, "total_mrr").alias("active_mrr"),
        pick(True, "total_mrr").alias("lost_mrr"),
        pick(False, "avg_lifetime_days").alias("avg_lifetime_active"),
        pick(True, "avg_lifetime_days").alias("avg_lifetime_churned"),
    )


def mrr_split(revenue: DataFrame) -> DataFrame:
    """Shares of active and lost revenue, one place, from the rounded
    totals; NULL shares when the totals sum to 0."""
    # The window spans at most two rows, one per known flag.
    total = F.sum("total_mrr").over(Window.partitionBy())
    return (
        revenue.filter(F.col("churn_flag").isNotNull())
        .select(
            status_label("churn_flag").alias("status"),
            F.col("total_mrr").cast("double").alias("total_mrr"),
            round_half_up(F.try_divide(F.col("total_mrr") * 100.0, total), 1).alias("pct"),
        )
        .orderBy("status")
    )


def mrr_by_plan_status(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Unrounded mean MRR by the subscription's plan tier and the owning
    account's churn flag (``acct_churn``).  Rows with a NULL plan or flag,
    and so orphan subscriptions, drop out.

    Subscriptions are reduced to exact sums and counts per account and plan
    before the join, so an account with many subscriptions is one row.
    """
    per_account = (
        subscriptions.filter(F.col("plan_tier").isNotNull())
        .groupBy("account_id", "plan_tier")
        .agg(F.sum("mrr_amount").alias("mrr_sum"), F.count("mrr_amount").alias("mrr_n"))
    )
    flags = accounts.filter(F.col("churn_flag").isNotNull()).select(
        "account_id", F.col("churn_flag").alias("acct_churn")
    )
    return (
        per_account.join(flags, "account_id")
        .groupBy("plan_tier", "acct_churn")
        .agg(
            F.try_divide(F.sum("mrr_sum").cast("double"), F.sum("mrr_n").cast("double")).alias("mrr_amount")
        )
        .select("plan_tier", "acct_churn", "mrr_amount", status_label("acct_churn").alias("status"))
        .orderBy("plan_tier", "acct_churn")
    )


def month_calendar(spark: SparkSession, first: str, last: str) -> DataFrame:
    """First days of the months from ``first`` to ``last``, one row each."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias(
            "month"
        )
    )


def _first_month_on_or_after(day):
    start = F.trunc(day, "month")
    return F.when(start == day, start).otherwise(F.add_months(start, 1))


def _activity_deltas(subscriptions: DataFrame, first: str, last: str, *keys: str) -> DataFrame:
    """Each subscription as at most two signed rows: +MRR at the first report
    month it is active on, -MRR at the month after the last one.

    A subscription is active on day D when ``start_date <= D`` and
    ``end_date`` is NULL or after D.  Months are their first days and are
    clipped to the report window; a later running sum over months turns the
    deltas back into the revenue active on each first day.
    """
    lo = F.lit(first).cast("date")
    hi = F.lit(last).cast("date")
    on = _first_month_on_or_after(F.col("start_date"))
    off = F.when(F.col("end_date").isNotNull(), _first_month_on_or_after(F.col("end_date")))
    mrr = F.coalesce(F.col("mrr_amount"), F.lit(0).cast("decimal(18,2)"))
    spans = subscriptions.select(
        *keys,
        F.when(on.isNotNull(), F.greatest(on, lo)).alias("on"),
        off.alias("off"),
        mrr.alias("mrr"),
    ).filter(
        F.col("on").isNotNull()
        & (F.col("on") <= hi)
        & (F.col("off").isNull() | (F.col("off") > F.col("on")))
    )
    rows = F.array(
        F.struct(F.col("on").alias("month"), F.lit(1).alias("n"), F.col("mrr").alias("mrr")),
        F.struct(
            F.when(F.col("off") <= hi, F.col("off")).alias("month"),
            F.lit(-1).alias("n"),
            (-F.col("mrr")).alias("mrr"),
        ),
    )
    return (
        spans.select(*keys, F.explode(rows).alias("d"))
        .filter(F.col("d.month").isNotNull())
        .select(*keys, "d.month", "d.n", "d.mrr")
    )


def monthly_active_mrr(
    subscriptions: DataFrame, first: str = REPORT_FIRST_MONTH, last: str = REPORT_LAST_MONTH
) -> DataFrame:
    """Subscriptions active on the first day of each month and their summed
    MRR, one row for every month of the window.

    Each subscription contributes two signed rows, which are summed per
    month in the scan stage; a running sum over the few month rows gives the
    active totals.  Work grows with the number of subscriptions, not with
    subscriptions times months.
    """
    spark = subscriptions.sparkSession
    deltas = (
        _activity_deltas(subscriptions, first, last)
        .groupBy("month")
        .agg(F.sum("n").alias("dn"), F.sum("mrr").alias("dmrr"))
    )
    # The calendar and the per-month deltas both hold one row per month.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        month_calendar(spark, first, last)
        .join(F.broadcast(deltas), "month", "left")
        .select(
            "month",
            F.sum(F.coalesce("dn", F.lit(0))).over(running).cast("long").alias("active_subscriptions"),
            F.sum(F.coalesce("dmrr", F.lit(0).cast("decimal(18,2)"))).over(running).cast("decimal(38,2)").alias(
                "active_mrr"
            ),
        )
        .orderBy("month")
    )


def mrr_movements(
    subscriptions: DataFrame, first: str = REPORT_FIRST_MONTH, last: str = REPORT_LAST_MONTH
) -> DataFrame:
    """The monthly revenue bridge by account: new, expansion, contraction
    and churned MRR from each month's first day to the next.

    Per account the subscription deltas are summed per month first, which
    leaves at most one row per account and month however many
    subscriptions the account holds.  A running sum over those rows gives
    the account's MRR ``c`` on each month with a change and ``p = c - delta``
    on the month before; months without a change move nothing.
    """
    spark = subscriptions.sparkSession
    per_account = (
        _activity_deltas(subscriptions, first, last, "account_id")
        .groupBy("account_id", "month")
        .agg(F.sum("mrr").alias("delta"))
    )
    running = (
        Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    zero = F.lit(0).cast("decimal(18,2)")
    c = F.col("c")
    p = F.col("p")
    moves = (
        per_account.withColumn("c", F.sum("delta").over(running))
        .withColumn("p", F.col("c") - F.col("delta"))
        .filter(F.col("month") > F.lit(first).cast("date"))
        .groupBy("month")
        .agg(
            F.sum(F.when((p == 0) & (c > 0), c).otherwise(zero)).alias("new_mrr"),
            F.sum(F.when((p > 0) & (c > p), c - p).otherwise(zero)).alias("expansion_mrr"),
            F.sum(F.when((c > 0) & (c < p), p - c).otherwise(zero)).alias("contraction_mrr"),
            F.sum(F.when((p > 0) & (c == 0), p).otherwise(zero)).alias("churned_mrr"),
        )
    )
    calendar = month_calendar(spark, first, last).filter(F.col("month") > F.lit(first).cast("date"))
    money = [
        F.coalesce(F.col(m), zero).cast("decimal(38,2)").alias(m)
        for m in ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")
    ]
    return calendar.join(F.broadcast(moves), "month", "left").select("month", *money).orderBy("month")


def net_revenue_retention_by_cohort(
    subscriptions: DataFrame,
    accounts: DataFrame,
    first: str = REPORT_FIRST_MONTH,
    last: str = REPORT_LAST_MONTH,
) -> DataFrame:
    """Net revenue retention of each signup cohort: the cohort's MRR on the
    first day of each month, as a percentage of its MRR on the first day of
    the month after signup (expansion raises it, contraction and churn
    lower it).

    Per-account revenue deltas are summed per (cohort, month) after the
    join, so the running sum that restores the cohort's MRR spans at most
    one row per cohort and month.  Each cohort's months come from a
    generated sequence, not from a join.
    """
    lo = F.lit(first).cast("date")
    hi = F.lit(last).cast("date")
    deltas = _activity_deltas(subscriptions, first, last, "account_id").groupBy("account_id", "month").agg(
        F.sum("mrr").alias("delta")
    )
    cohorts = accounts.filter(F.col("signup_date").isNotNull()).select(
        "account_id", month_start("signup_date").alias("cohort_month")
    )
    start = F.greatest(F.col("cohort_month"), lo)
    per_cohort = (
        deltas.join(cohorts, "account_id")
        .withColumn("month", F.greatest(F.col("month"), start))
        .groupBy("cohort_month", "month")
        .agg(F.sum("delta").alias("delta"))
    )
    grid = (
        cohorts.select("cohort_month")
        .distinct()
        .filter(F.col("cohort_month") <= hi)
        .select("cohort_month", F.explode(F.sequence(start, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    running = (
        Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    zero = F.lit(0).cast("decimal(18,2)")
    mrr = grid.join(per_cohort, ["cohort_month", "month"], "left").withColumn(
        "cohort_mrr", F.sum(F.coalesce("delta", zero)).over(running).cast("decimal(38,2)")
    )
    base_month = F.greatest(F.add_months("cohort_month", 1), lo)
    whole = Window.partitionBy("cohort_month")
    base = F.max(F.when(F.col("month") == base_month, F.col("cohort_mrr"))).over(whole)
    return (
        mrr.withColumn("base_mrr", base)
        .filter(F.col("month") >= base_month)
        .select(
            "cohort_month",
            "month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since_signup"),
            "cohort_mrr",
            round_half_up(
                F.try_divide(F.col("cohort_mrr").cast("double") * 100.0, F.col("base_mrr").cast("double")), 1
            ).alias("nrr_pct"),
        )
        .orderBy("cohort_month", "month")
    )
