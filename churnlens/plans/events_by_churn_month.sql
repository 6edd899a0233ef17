-- Churn events left-joined to accounts, counted by churn month.
SELECT CAST(date_trunc('month', e.churn_date) AS DATE) AS churn_month, count(*) AS events
FROM churn_events e LEFT JOIN accounts a ON e.account_id = a.account_id
WHERE e.churn_date IS NOT NULL
GROUP BY 1
ORDER BY 1
