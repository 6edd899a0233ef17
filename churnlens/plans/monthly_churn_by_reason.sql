-- Churn event rows per month and reason code.
SELECT CAST(date_trunc('month', churn_date) AS DATE) AS month, reason_code, count(*) AS churn_count
FROM churn_events
GROUP BY 1, 2
