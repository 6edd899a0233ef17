-- Accounts of each cohort with a subscription overlapping each month since signup.
WITH cohorts AS (
  SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS cohort_size
  FROM accounts WHERE signup_date IS NOT NULL GROUP BY 1
), months AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m)
), grid AS (
  SELECT c.cohort_month, c.cohort_size, m.month FROM cohorts c JOIN months m ON m.month >= c.cohort_month
), active AS (
  SELECT g.cohort_month, g.month, count(DISTINCT a.account_id) AS active_accounts
  FROM grid g
  JOIN accounts a ON CAST(date_trunc('month', a.signup_date) AS DATE) = g.cohort_month
  JOIN subscriptions s ON s.account_id = a.account_id
   AND s.start_date <= coalesce(s.end_date, DATE '2025-01-01')
   AND s.start_date <= last_day(g.month)
   AND coalesce(s.end_date, DATE '2025-01-01') >= g.month
  GROUP BY 1, 2
)
SELECT g.cohort_month,
       CAST(datediff('month', g.cohort_month, g.month) AS INTEGER) AS months_since_signup,
       g.month, g.cohort_size,
       CAST(coalesce(x.active_accounts, 0) AS BIGINT) AS active_accounts,
       round(CAST(coalesce(x.active_accounts, 0) AS DOUBLE) * 100 / g.cohort_size, 1) AS retention_pct
FROM grid g LEFT JOIN active x ON g.cohort_month = x.cohort_month AND g.month = x.month
ORDER BY 1, 2
