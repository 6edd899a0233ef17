-- Exact median of days to churn.
SELECT CAST(median(datediff('day', a.signup_date, e.churn_date)) AS DOUBLE) AS median_days
FROM churn_events e JOIN accounts a ON e.account_id = a.account_id
WHERE datediff('day', a.signup_date, e.churn_date) >= 0
