-- Flagged accounts left-joined to their churn events, rows counted per signup cohort.
SELECT CAST(date_trunc('month', a.signup_date) AS DATE) AS cohort_month, count(*) AS churned
FROM accounts a LEFT JOIN churn_events e ON a.account_id = e.account_id
WHERE a.churn_flag AND a.signup_date IS NOT NULL
GROUP BY 1
ORDER BY 1
