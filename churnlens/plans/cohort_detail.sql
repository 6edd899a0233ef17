-- The cohort table as displayed: month text, new accounts, churned, retention and churn rates.
WITH r AS (
WITH base AS (
  SELECT account_id, churn_flag, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
  FROM accounts WHERE signup_date IS NOT NULL
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM base GROUP BY 1
), churned AS (
  SELECT b.cohort_month, count(*) AS churned
  FROM base b LEFT JOIN churn_events e ON b.account_id = e.account_id
  WHERE b.churn_flag GROUP BY 1
)
SELECT s.cohort_month, s.cohort_size, CAST(coalesce(c.churned, 0) AS BIGINT) AS churned,
       round_even((1 - CAST(coalesce(c.churned, 0) AS DOUBLE) / s.cohort_size) * 100 * 10, 0) / 10 AS retention_rate,
       round_even(CAST(coalesce(c.churned, 0) AS DOUBLE) / s.cohort_size * 100 * 10, 0) / 10 AS churn_rate,
       strftime(s.cohort_month, '%Y-%m') AS cohort_str
FROM sizes s LEFT JOIN churned c ON s.cohort_month = c.cohort_month
)
SELECT cohort_str AS "Cohort Month", cohort_size AS "New Accounts", churned AS "Churned",
       retention_rate AS "Retention %", churn_rate AS "Churn %"
FROM r
