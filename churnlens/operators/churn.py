"""Churn analysis: reasons, rates by segment, timing.

Three meanings of "churned" exist in the data and are never reconciled:
the account flag, the subscription flag and a row in ``churn_events``.
Each operator names the one it uses.

Group keys are compared as stored: case and trailing blanks make distinct
values and NULL forms its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import flag_count, month_start
from churnlens.functions.rounding import round_half_up

DEFAULT_REASONS = ("features", "pricing", "support", "budget", "competitor", "unknown")
"""Reason codes shown as columns of the plan-by-reason matrix, in display order."""

SEGMENT_DIMENSIONS = ("plan_tier", "country", "referral_source")
"""Account columns the dashboard segments churn by."""


def churn_reasons(events: DataFrame) -> DataFrame:
    """Event rows per reason code and each code's share of all event rows.

    Columns ``reason_code, count, pct`` with ``pct`` rounded to one place,
    halves away from zero; ordered by count descending, then code.
    """
    counts = events.groupBy("reason_code").agg(F.count(F.lit(1)).alias("count"))
    # The unpartitioned window runs over one row per distinct code only.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "reason_code",
        "count",
        round_half_up(F.col("count") * 100.0 / total, 1).alias("pct"),
    ).orderBy(F.desc("count"), F.asc_nulls_last("reason_code"))


def _rate_aggs() -> list:
    return [
        flag_count("churn_flag").alias("churned"),
        F.count(F.lit(1)).alias("total"),
        round_half_up(F.avg(F.col("churn_flag").cast("double")) * 100, 1).alias("churn_rate"),
    ]


def churn_rate_by(accounts: DataFrame, dimension: str) -> DataFrame:
    """Account churn by one account column from the account churn flag.

    ``total`` counts every row of the group, NULL flags included; ``churned``
    counts true flags; ``churn_rate`` is 100 times the mean flag over the
    non-NULL flags, one place, halves away from zero.
    """
    return (
        accounts.groupBy(dimension)
        .agg(*_rate_aggs())
        .select(dimension, "churned", "total", "churn_rate")
        .orderBy(F.desc_nulls_last("churn_rate"), F.asc_nulls_last(dimension))
    )


def churn_by_plan(accounts: DataFrame) -> DataFrame:
    """Churn rate per account plan tier."""
    return churn_rate_by(accounts, "plan_tier")


def churn_by_country(accounts: DataFrame) -> DataFrame:
    """Churn rate per account country, as stored."""
    return churn_rate_by(accounts, "country")


def churn_by_referral(accounts: DataFrame) -> DataFrame:
    """Churn rate per referral source."""
    return churn_rate_by(accounts, "referral_source")


def churn_rate_all_dimensions(
    accounts: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Churn rate for every segment column from a single scan of accounts.

    The rows are unpivoted to ``(dimension, value)`` in the scan stage and
    aggregated once, so the table is read and shuffled once rather than
    once per column.
    """
    long = accounts.select(
        "churn_flag", *[F.col(d).cast("string").alias(d) for d in dimensions]
    ).unpivot(["churn_flag"], list(dimensions), "dimension", "value")
    return (
        long.groupBy("dimension", "value")
        .agg(*_rate_aggs())
        .select("dimension", "value", "churned", "total", "churn_rate")
        .orderBy("dimension", F.desc_nulls_last("churn_rate"), F.asc_nulls_last("value"))
    )


def churn_cube(accounts: DataFrame) -> DataFrame:
    """Churn for every combination of plan, country and referral source
    with all subtotals and the grand total.

    A ``*_all`` flag is true where the column is rolled up; a stored NULL
    keeps its flag false.
    """
    return (
        accounts.cube("plan_tier", "country", "referral_source")
        .agg(
            F.grouping("plan_tier").cast("boolean").alias("plan_all"),
            F.grouping("country").cast("boolean").alias("country_all"),
            F.grouping("referral_source").cast("boolean").alias("referral_all"),
            *_rate_aggs(),
        )
        .select(
            "plan_tier",
            "country",
            "referral_source",
            "plan_all",
            "country_all",
            "referral_all",
            "churned",
            "total",
            "churn_rate",
        )
    )


def monthly_churn(events: DataFrame) -> DataFrame:
    """Churn event rows per calendar month of the churn date; months with
    no events are absent.  A NULL date forms a NULL month."""
    return (
        events.groupBy(month_start("churn_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("churn_count"))
        .orderBy(F.asc_nulls_last("month"))
    )


def monthly_churn_by_reason(events: DataFrame) -> DataFrame:
    """Churn event rows per month and reason code."""
    return (
        events.groupBy(month_start("churn_date").alias("month"), "reason_code")
        .agg(F.count(F.lit(1)).alias("churn_count"))
        .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("reason_code"))
    )


def _events_per_account(events: DataFrame, *keys) -> DataFrame:
    """Event rows counted per account and ``keys`` before any join, so a
    busy account reaches the join as one row per key, not one per event."""
    return events.groupBy("account_id", *keys).agg(F.count(F.lit(1)).alias("n_events"))


def monthly_churn_by_plan(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Churn events per month and the account's plan tier; events with no
    matching account are dropped."""
    per_account = _events_per_account(events, month_start("churn_date").alias("month"))
    plans = accounts.select("account_id", "plan_tier")
    return (
        per_account.join(plans, "account_id")
        .groupBy("month", "plan_tier")
        .agg(F.sum("n_events").alias("churn_count"))
        .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("plan_tier"))
    )


def days_to_churn(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Days from signup to each churn event, one row per matched event row.

    Events with no matching account, NULL dates and negative differences
    are dropped; 0 is kept and repeated event rows repeat.
    """
    signups = accounts.select("account_id", "signup_date")
    d = F.datediff("churn_date", "signup_date").cast("long")
    return (
        events.select("account_id", "churn_date").join(signups, "account_id")
        .select(d.alias("days_to_churn"))
        .filter(F.col("days_to_churn") >= 0)
    )


def days_to_churn_counts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """The days-to-churn multiset as ``days_to_churn, n`` pairs.

    Events are first counted per (account, churn date), so an account with
    many events reaches the join as one row per date; the pairs are then
    summed per day value.  The result is bounded by the span of dates.
    """
    per_day = events.groupBy("account_id", "churn_date").agg(F.count(F.lit(1)).alias("n"))
    signups = accounts.select("account_id", "signup_date")
    d = F.datediff("churn_date", "signup_date").cast("long")
    return (
        per_day.join(signups, "account_id")
        .select(d.alias("days_to_churn"), "n")
        .filter(F.col("days_to_churn") >= 0)
        .groupBy("days_to_churn")
        .agg(F.sum("n").alias("n"))
    )


def _value_counts(days: DataFrame) -> DataFrame:
    """Distinct day values with their multiplicity.  Accepts the rows of
    ``days_to_churn`` or the pairs of ``days_to_churn_counts``; the result
    is bounded by the span of dates, not by the number of events."""
    if "n" in days.columns:
        return days.select("days_to_churn", "n")
    return days.groupBy("days_to_churn").agg(F.count(F.lit(1)).alias("n"))


def days_to_churn_histogram(days: DataFrame, nbins: int = 30) -> DataFrame:
    """Equal-width histogram of days-to-churn values in at most ``nbins`` bins.

    With ``lo``/``hi`` the minimum and maximum, ``width = ceil((hi-lo+1)/nbins)``
    (at least 1) and bin ``i`` covers ``[lo + i*width, lo + (i+1)*width)``.
    Empty bins are absent.  The values are first reduced to distinct values
    with counts, so the global bounds are found over that small table.
    """
    counts = _value_counts(days)
    everything = Window.partitionBy()
    lo = F.min("days_to_churn").over(everything)
    hi = F.max("days_to_churn").over(everything)
    width = F.greatest(F.ceil((hi - lo + 1) / F.lit(float(nbins))), F.lit(1)).cast("long")
    binned = (
        counts.withColumn("lo", lo)
        .withColumn("width", width)
        .withColumn("bin", F.floor((F.col("days_to_churn") - F.col("lo")) / F.col("width")))
        .withColumn("bin_start", (F.col("lo") + F.col("bin") * F.col("width")).cast("long"))
        .withColumn("bin_end", (F.col("bin_start") + F.col("width")).cast("long"))
    )
    return (
        binned.groupBy("bin_start", "bin_end")
        .agg(F.sum("n").cast("long").alias("count"))
        .orderBy("bin_start")
    )


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
"""Probabilities reported by the quantile tables."""


def _by_probability(values: DataFrame, ps: list[float], dtype: str) -> DataFrame:
    """One row per probability from the one-row array ``v`` of quantiles;
    every probability keeps its row, with NULL days when there are no
    values."""
    return values.select(F.posexplode(F.array(*[F.lit(p) for p in ps])).alias("i", "p"), "v").select(
        F.col("p").cast("double").alias("p"),
        F.col("v")[F.col("i")].cast(dtype).alias("days"),
    ).orderBy("p")


def median_days_to_churn(days: DataFrame) -> DataFrame:
    """Exact median: the middle value, or the mean of the two middle values
    for an even count; NULL when there are no values."""
    counts = _value_counts(days)
    return counts.agg(
        F.percentile("days_to_churn", 0.5, F.col("n")).cast("double").alias("median_days")
    )


def days_to_churn_quantiles(days: DataFrame, probabilities: Sequence[float] = QUANTILES) -> DataFrame:
    """Exact quantiles with linear interpolation between neighbours: with
    ``h = (n-1)*p`` the value is ``x[floor h] + (h - floor h) * (x[ceil h] - x[floor h])``.

    The exact percentile runs over distinct values with their counts.
    """
    counts = _value_counts(days)
    ps = [float(p) for p in probabilities]
    values = counts.agg(
        F.percentile("days_to_churn", F.array(*[F.lit(p) for p in ps]), F.col("n")).alias("v")
    )
    return _by_probability(values, ps, "double")


def approx_median_days_to_churn(days: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median from a mergeable quantile sketch, for very large
    event logs; the rank error is at most ``n / accuracy``."""
    return days.agg(
        F.percentile_approx("days_to_churn", 0.5, accuracy).cast("long").alias("median_days")
    )


def approx_days_to_churn_quantiles(
    days: DataFrame, probabilities: Sequence[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles from one quantile sketch over the raw values."""
    ps = [float(p) for p in probabilities]
    values = days.agg(
        F.percentile_approx("days_to_churn", F.array(*[F.lit(p) for p in ps]), accuracy).alias("v")
    )
    return _by_probability(values, ps, "long")


def reasons_by_plan(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Churn events per account plan tier and reason code; events with no
    matching account are dropped.  Ordered by plan, count descending, code."""
    per_account = _events_per_account(events, "reason_code")
    plans = accounts.select("account_id", "plan_tier")
    return (
        per_account.join(plans, "account_id")
        .groupBy("plan_tier", "reason_code")
        .agg(F.sum("n_events").cast("long").alias("count"))
        .orderBy(F.asc_nulls_last("plan_tier"), F.desc("count"), F.asc_nulls_last("reason_code"))
    )


def reasons_by_plan_matrix(
    counts: DataFrame, reasons: Sequence[str] | None = DEFAULT_REASONS
) -> DataFrame:
    """The plan-by-reason counts as a matrix: one row per plan, one column
    per listed reason, 0 where there is no count.  Codes outside the list
    appear in no column, but their plan keeps its row.

    With ``reasons=None`` the columns are the distinct codes found, which
    costs one extra job to find them.
    """
    grouped = counts.groupBy("plan_tier")
    pivoted = grouped.pivot("reason_code", list(reasons)) if reasons is not None else grouped.pivot("reason_code")
    out = pivoted.agg(F.sum("count"))
    value_cols = [c for c in out.columns if c != "plan_tier"]
    return out.select(
        "plan_tier", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c) for c in value_cols]
    ).orderBy(F.asc_nulls_last("plan_tier"))


def reactivation_rate(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Share of churn events whose account came back, per account plan tier
    and reason code.  Events are counted per account first; events with no
    matching account are dropped, and an event delivered twice counts once."""
    per_account = events.dropDuplicates(["churn_event_id"]).groupBy("account_id", "reason_code").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("is_reactivation").eqNullSafe(True)).alias("n_back"),
    )
    plans = accounts.select("account_id", "plan_tier")
    return (
        per_account.join(plans, "account_id")
        .groupBy("plan_tier", "reason_code")
        .agg(F.sum("n_events").alias("events"), F.sum("n_back").alias("reactivated"))
        .select(
            "plan_tier",
            "reason_code",
            F.col("events").cast("long"),
            F.col("reactivated").cast("long"),
            round_half_up(F.col("reactivated") * 100.0 / F.col("events"), 1).alias("reactivation_pct"),
        )
        .orderBy(F.asc_nulls_last("plan_tier"), F.asc_nulls_last("reason_code"))
    )


def refund_impact(events: DataFrame) -> DataFrame:
    """Refunds paid on churn per month and reason code: events, events with
    a refund, total refunds (exact) and the mean refund over events with a
    known amount.  An event delivered twice counts once."""
    return (
        events.dropDuplicates(["churn_event_id"]).groupBy(month_start("churn_date").alias("month"), "reason_code")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("refund_amount_usd") > 0).alias("refunded_events"),
            F.coalesce(F.sum("refund_amount_usd"), F.lit(0).cast("decimal(18,2)"))
            .cast("decimal(38,2)")
            .alias("total_refund"),
            F.try_divide(
                F.sum("refund_amount_usd").cast("double"), F.count("refund_amount_usd").cast("double")
            ).alias("avg_refund"),
        )
        .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("reason_code"))
    )
