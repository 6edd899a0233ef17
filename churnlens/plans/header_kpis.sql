-- Header cards with no filter selected: account totals and mean active lifetime.
WITH subs AS (
  SELECT *, coalesce(end_date, DATE '2025-01-01') AS end_date_filled,
         CASE WHEN datediff('day', start_date, coalesce(end_date, DATE '2025-01-01')) < 0 THEN 0
              ELSE datediff('day', start_date, coalesce(end_date, DATE '2025-01-01')) END AS duration_days
  FROM subscriptions
)
SELECT count(*) AS total_accounts,
       count(*) - count(*) FILTER (WHERE churn_flag) AS active_accounts,
       count(*) FILTER (WHERE churn_flag) AS churned_accounts,
       coalesce(CAST(count(*) FILTER (WHERE churn_flag) AS DOUBLE) * 100 / nullif(count(*), 0), 0.0) AS churn_rate,
       coalesce((SELECT round(avg(duration_days), 0) FROM subs WHERE churn_flag = false), 0.0) AS avg_lifetime_active
FROM accounts
