-- Scored tickets matched to accounts, with the account flag and status.
SELECT t.*, a.churn_flag,
       CASE WHEN a.churn_flag THEN 'Churned' WHEN NOT a.churn_flag THEN 'Active' END AS status
FROM support_tickets t JOIN accounts a ON t.account_id = a.account_id
WHERE t.satisfaction_score IS NOT NULL
