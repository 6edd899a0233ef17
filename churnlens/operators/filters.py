"""Sidebar filters and the KPI cards they drive.

A filter list of ``None`` keeps every value and an empty list keeps
nothing.  Values are compared as stored text, and a NULL value passes only
when its list holds ``None``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import flag_count
from churnlens.functions.rounding import round_half_up
from churnlens.operators.churn import SEGMENT_DIMENSIONS


def filter_options(accounts: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Distinct values offered by each filter, as ``dimension, value`` rows."""
    return (
        accounts.select(*[F.col(d).cast("string").alias(d) for d in dimensions])
        .unpivot([], list(dimensions), "dimension", "value")
        .distinct()
        .orderBy("dimension", F.asc_nulls_last("value"))
    )


def in_list(col: Column | str, values: Sequence | None) -> Column | None:
    """Membership test for one filter list; None when the list is absent.

    The test is a plain ``IN`` (plus ``IS NULL`` when the list holds None),
    so it is pushed to the Parquet scan.  A NULL value makes ``IN`` NULL,
    which a filter treats as false.
    """
    c = F.col(col) if isinstance(col, str) else col
    if values is None:
        return None
    present = [v for v in values if v is not None]
    if len(present) == len(values):
        return c.isin(*present) if present else F.lit(False)
    return (c.isin(*present) | c.isNull()) if present else c.isNull()


def account_filter(
    plans: Sequence | None = None,
    countries: Sequence | None = None,
    referrals: Sequence | None = None,
) -> Column:
    """The AND of the three filter lists as one predicate."""
    tests = [
        t
        for t in (in_list("plan_tier", plans), in_list("country", countries), in_list("referral_source", referrals))
        if t is not None
    ]
    if not tests:
        return F.lit(True)
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def filter_accounts(
    accounts: DataFrame,
    plans: Sequence | None = None,
    countries: Sequence | None = None,
    referrals: Sequence | None = None,
) -> DataFrame:
    """Account rows selected by the three filters, unchanged.  The predicate
    reaches the Parquet scan as pushed filters."""
    return accounts.filter(account_filter(plans, countries, referrals))


def filter_churn_events(
    events: DataFrame,
    accounts: DataFrame,
    plans: Sequence | None = None,
    countries: Sequence | None = None,
    referrals: Sequence | None = None,
) -> DataFrame:
    """Churn event rows of the selected accounts, each once however many
    account rows match (a left semi join; ids are never collected)."""
    chosen = filter_accounts(accounts, plans, countries, referrals).select("account_id").distinct()
    return events.join(chosen, "account_id", "left_semi").select(*events.columns)


def account_kpis(accounts: DataFrame) -> DataFrame:
    """Total, active and churned accounts and the unrounded churn rate over
    any account set; one row, also on empty input.  A NULL flag counts as
    active."""
    return accounts.agg(
        F.count(F.lit(1)).alias("total"), flag_count("churn_flag").alias("churned")
    ).select(
        "total",
        (F.col("total") - F.col("churned")).alias("active"),
        "churned",
        F.coalesce(F.try_divide(F.col("churned") * 100.0, F.col("total").cast("double")), F.lit(0.0)).alias(
            "churn_rate"
        ),
    )


def header_kpis(
    accounts: DataFrame,
    subscriptions: DataFrame,
    plans: Sequence | None = None,
    countries: Sequence | None = None,
    referrals: Sequence | None = None,
) -> DataFrame:
    """The five header cards: account KPIs of the filtered accounts and the
    mean lifetime of active subscriptions, which ignores the filters.

    The lifetime is a scalar subquery over the unfiltered subscriptions, so
    each filter change re-runs one filtered account scan plus that one
    aggregate, and nothing is joined.
    """
    kpis = account_kpis(filter_accounts(accounts, plans, countries, referrals))
    lifetime = subscriptions.filter(F.col("churn_flag").eqNullSafe(False)).agg(
        F.coalesce(round_half_up(F.avg("duration_days"), 0), F.lit(0.0)).alias("avg_lifetime_active")
    )
    return kpis.select(
        F.col("total").alias("total_accounts"),
        F.col("active").alias("active_accounts"),
        F.col("churned").alias("churned_accounts"),
        "churn_rate",
        lifetime.scalar().cast("double").alias("avg_lifetime_active"),
    )
