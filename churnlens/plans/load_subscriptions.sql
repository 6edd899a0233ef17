-- Typed subscriptions with the filled end date and duration in days.
WITH subs AS (
  SELECT *, coalesce(end_date, DATE '2025-01-01') AS end_date_filled,
         CASE WHEN datediff('day', start_date, coalesce(end_date, DATE '2025-01-01')) < 0 THEN 0
              ELSE datediff('day', start_date, coalesce(end_date, DATE '2025-01-01')) END AS duration_days
  FROM subscriptions
)
SELECT subscription_id, account_id, start_date, end_date, plan_tier, seats, mrr_amount, arr_amount,
       is_trial, upgrade_flag, downgrade_flag, churn_flag, billing_frequency, auto_renew_flag,
       end_date_filled, CAST(duration_days AS BIGINT) AS duration_days
FROM subs
