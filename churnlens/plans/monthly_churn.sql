-- Churn event rows per calendar month of the churn date.
SELECT CAST(date_trunc('month', churn_date) AS DATE) AS month, count(*) AS churn_count
FROM churn_events
GROUP BY 1
ORDER BY 1
