"""Outreach alerts for accounts after support escalations.

An account still counted as active (churn flag not true) is flagged when it
had an escalated ticket in the last ``window_days`` before the books' close
and at least one of: an escalated ticket still open, a mean satisfaction of
its escalated tickets at or below ``low_score``, or ``repeat`` or more
escalations overall.  Priority is ``high`` when an escalation is still open
or scored low, ``medium`` otherwise.

Tickets are reduced to one row per account before the join to accounts, so
an account with a large share of the tickets is a single row there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens import AS_OF


def escalation_alerts(
    tickets: DataFrame,
    accounts: DataFrame,
    as_of: str = AS_OF,
    window_days: int = 90,
    low_score: float = 2.0,
    repeat: int = 2,
) -> DataFrame:
    """Accounts to contact, with the evidence and a priority."""
    close = F.lit(as_of).cast("timestamp_ntz")
    since = close - F.expr(f"INTERVAL {int(window_days)} DAYS")
    escalated = F.col("escalation_flag").eqNullSafe(True)
    per_account = tickets.groupBy("account_id").agg(
        F.count_if(escalated).alias("escalations"),
        F.count_if(escalated & (F.col("submitted_at") >= since) & (F.col("submitted_at") < close)).alias(
            "recent_escalations"
        ),
        F.count_if(escalated & F.col("closed_at").isNull()).alias("open_escalations"),
        F.avg(F.when(escalated, F.col("satisfaction_score"))).alias("escalated_satisfaction"),
        F.max(F.when(escalated, F.col("submitted_at"))).alias("last_escalation_at"),
    )
    active = accounts.filter(~F.col("churn_flag").eqNullSafe(True)).select("account_id", "plan_tier")
    low = F.coalesce(F.col("escalated_satisfaction") <= F.lit(float(low_score)), F.lit(False))
    open_ = F.col("open_escalations") > 0
    repeated = F.col("escalations") >= F.lit(int(repeat))
    reason = F.concat_ws(
        ", ",
        F.when(open_, F.lit("open escalation")),
        F.when(low, F.lit("low satisfaction")),
        F.when(repeated, F.lit("repeated escalations")),
    )
    return (
        per_account.join(active, "account_id")
        .filter((F.col("recent_escalations") > 0) & (open_ | low | repeated))
        .select(
            "account_id",
            "plan_tier",
            F.col("escalations").cast("long"),
            F.col("recent_escalations").cast("long"),
            F.col("open_escalations").cast("long"),
            "escalated_satisfaction",
            "last_escalation_at",
            F.when(open_ | low, F.lit("high")).otherwise(F.lit("medium")).alias("priority"),
            reason.alias("reason"),
        )
        .orderBy(F.asc("priority"), F.desc("recent_escalations"), "account_id")
    )
