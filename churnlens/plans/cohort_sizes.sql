-- Account rows per signup month.
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS cohort_size
FROM accounts
WHERE signup_date IS NOT NULL
GROUP BY 1
ORDER BY 1
