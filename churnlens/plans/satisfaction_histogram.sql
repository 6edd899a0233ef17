-- Half-point score histogram per churn status.
SELECT CASE WHEN a.churn_flag THEN 'Churned' WHEN NOT a.churn_flag THEN 'Active' END AS status,
       CAST(floor(t.satisfaction_score / 0.5) * 0.5 AS DOUBLE) AS bin_start,
       count(*) AS count
FROM support_tickets t JOIN accounts a ON t.account_id = a.account_id
WHERE t.satisfaction_score IS NOT NULL
GROUP BY 1, 2
