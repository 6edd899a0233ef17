-- Kaplan-Meier survival of subscriptions over duration_days; churned are events.
WITH subs AS (
  SELECT *, coalesce(end_date, DATE '2025-01-01') AS end_date_filled,
         CASE WHEN datediff('day', start_date, coalesce(end_date, DATE '2025-01-01')) < 0 THEN 0
              ELSE datediff('day', start_date, coalesce(end_date, DATE '2025-01-01')) END AS duration_days
  FROM subscriptions
), k AS (
  SELECT duration_days AS t, count(*) FILTER (WHERE churn_flag) AS churned,
         count(*) FILTER (WHERE NOT churn_flag) AS censored
  FROM subs WHERE duration_days IS NOT NULL AND churn_flag IS NOT NULL GROUP BY 1
), r AS (
  SELECT t, churned, censored,
         sum(churned + censored) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk
  FROM k
)
SELECT CAST(t AS BIGINT) AS duration_days, CAST(at_risk AS BIGINT) AS at_risk, churned, censored,
       product(1 - CAST(churned AS DOUBLE) / at_risk) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM r
WHERE churned > 0
ORDER BY 1
