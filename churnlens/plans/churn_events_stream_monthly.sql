-- Distinct churn events per month and reason code.
SELECT CAST(date_trunc('month', churn_date) AS DATE) AS month, reason_code,
       count(DISTINCT churn_event_id) AS events
FROM churn_events
GROUP BY 1, 2
