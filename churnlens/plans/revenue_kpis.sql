-- The four revenue cards; a missing status gives 0.
WITH r AS (
WITH subs AS (
  SELECT *, coalesce(end_date, DATE '2025-01-01') AS end_date_filled,
         CASE WHEN datediff('day', start_date, coalesce(end_date, DATE '2025-01-01')) < 0 THEN 0
              ELSE datediff('day', start_date, coalesce(end_date, DATE '2025-01-01')) END AS duration_days
  FROM subscriptions
)
SELECT churn_flag,
       round(CAST(sum(mrr_amount) AS DOUBLE) / count(mrr_amount), 0) AS avg_mrr,
       round(CAST(sum(mrr_amount) AS DOUBLE), 0) AS total_mrr,
       round(avg(duration_days), 0) AS avg_lifetime_days
FROM subs
GROUP BY churn_flag
)
SELECT coalesce(max(total_mrr) FILTER (WHERE churn_flag = false), 0.0) AS active_mrr,
       coalesce(max(total_mrr) FILTER (WHERE churn_flag = true), 0.0) AS lost_mrr,
       coalesce(max(avg_lifetime_days) FILTER (WHERE churn_flag = false), 0.0) AS avg_lifetime_active,
       coalesce(max(avg_lifetime_days) FILTER (WHERE churn_flag = true), 0.0) AS avg_lifetime_churned
FROM r
