-- Churn events matched to accounts, per month and the account's plan tier.
SELECT CAST(date_trunc('month', e.churn_date) AS DATE) AS month, a.plan_tier, count(*) AS churn_count
FROM churn_events e JOIN accounts a ON e.account_id = a.account_id
GROUP BY 1, 2
