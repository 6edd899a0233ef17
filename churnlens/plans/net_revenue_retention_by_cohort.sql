-- Cohort MRR on each month's first day relative to the month after signup.
WITH months AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m)
), cohorts AS (
  SELECT account_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
  FROM accounts WHERE signup_date IS NOT NULL
), grid AS (
  SELECT DISTINCT c.cohort_month, m.month
  FROM cohorts c JOIN months m ON m.month >= greatest(c.cohort_month, DATE '2023-01-01')
), mrr AS (
  SELECT g.cohort_month, g.month, coalesce(sum(coalesce(s.mrr_amount, 0)), 0) AS cohort_mrr
  FROM grid g
  LEFT JOIN cohorts c ON c.cohort_month = g.cohort_month
  LEFT JOIN subscriptions s ON s.account_id = c.account_id
   AND s.start_date <= g.month AND (s.end_date IS NULL OR s.end_date > g.month)
  GROUP BY 1, 2
), based AS (
  SELECT *, max(CASE WHEN month = greatest(CAST(cohort_month + INTERVAL 1 MONTH AS DATE), DATE '2023-01-01') THEN cohort_mrr END)
              OVER (PARTITION BY cohort_month) AS base_mrr
  FROM mrr
)
SELECT cohort_month, month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since_signup,
       CAST(cohort_mrr AS DECIMAL(38, 2)) AS cohort_mrr,
       round(CAST(cohort_mrr AS DOUBLE) * 100 / nullif(CAST(base_mrr AS DOUBLE), 0), 1) AS nrr_pct
FROM based
WHERE month >= greatest(CAST(cohort_month + INTERVAL 1 MONTH AS DATE), DATE '2023-01-01')
ORDER BY 1, 2
