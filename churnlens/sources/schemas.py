"""Fixed schemas of the five raw tables.

Columns are bound by name, never by position: exports may carry extra
columns in any order.  Every column may be NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("referral_source", T.StringType()),
        T.StructField("plan_tier", T.StringType()),
        T.StructField("seats", T.LongType()),
        T.StructField("is_trial", T.BooleanType()),
        T.StructField("churn_flag", T.BooleanType()),
    ]
)

SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("subscription_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("plan_tier", T.StringType()),
        T.StructField("seats", T.LongType()),
        T.StructField("mrr_amount", T.DecimalType(18, 2)),
        T.StructField("arr_amount", T.DecimalType(18, 2)),
        T.StructField("is_trial", T.BooleanType()),
        T.StructField("upgrade_flag", T.BooleanType()),
        T.StructField("downgrade_flag", T.BooleanType()),
        T.StructField("churn_flag", T.BooleanType()),
        T.StructField("billing_frequency", T.StringType()),
        T.StructField("auto_renew_flag", T.BooleanType()),
    ]
)

CHURN_EVENTS = T.StructType(
    [
        T.StructField("churn_event_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("churn_date", T.DateType()),
        T.StructField("reason_code", T.StringType()),
        T.StructField("refund_amount_usd", T.DecimalType(18, 2)),
        T.StructField("preceding_upgrade_flag", T.BooleanType()),
        T.StructField("preceding_downgrade_flag", T.BooleanType()),
        T.StructField("is_reactivation", T.BooleanType()),
        T.StructField("feedback_text", T.StringType()),
    ]
)

FEATURE_USAGE = T.StructType(
    [
        T.StructField("usage_id", T.LongType()),
        T.StructField("subscription_id", T.LongType()),
        T.StructField("usage_date", T.DateType()),
        T.StructField("feature_name", T.StringType()),
        T.StructField("usage_count", T.LongType()),
        T.StructField("usage_duration_secs", T.LongType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("is_beta_feature", T.BooleanType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

SUPPORT_TICKETS = T.StructType(
    [
        T.StructField("ticket_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("closed_at", T.TimestampNTZType()),
        T.StructField("resolution_time_hours", T.DoubleType()),
        T.StructField("priority", T.StringType()),
        T.StructField("first_response_time_minutes", T.LongType()),
        T.StructField("satisfaction_score", T.DoubleType()),
        T.StructField("escalation_flag", T.BooleanType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "subscriptions": SUBSCRIPTIONS,
    "churn_events": CHURN_EVENTS,
    "feature_usage": FEATURE_USAGE,
    "support_tickets": SUPPORT_TICKETS,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
