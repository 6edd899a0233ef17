-- Retention per signup cohort counting each flagged account once.
WITH g AS (
  SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
         count(*) AS cohort_size, count(*) FILTER (WHERE churn_flag) AS churned
  FROM accounts WHERE signup_date IS NOT NULL GROUP BY 1
)
SELECT cohort_month, cohort_size, churned,
       round_even((1 - CAST(churned AS DOUBLE) / cohort_size) * 100 * 10, 0) / 10 AS retention_rate,
       round_even(CAST(churned AS DOUBLE) / cohort_size * 100 * 10, 0) / 10 AS churn_rate,
       strftime(cohort_month, '%Y-%m') AS cohort_str
FROM g
ORDER BY 1
