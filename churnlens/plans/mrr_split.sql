-- Active and lost shares of the rounded revenue totals.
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
SELECT CASE WHEN churn_flag THEN 'Churned' ELSE 'Active' END AS status,
       total_mrr,
       round(total_mrr * 100 / nullif(sum(total_mrr) OVER (), 0), 1) AS pct
FROM r
WHERE churn_flag IS NOT NULL
