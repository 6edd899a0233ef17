-- Mean MRR by the subscription plan tier and the owning account's churn flag.
SELECT s.plan_tier, a.churn_flag AS acct_churn,
       CAST(sum(s.mrr_amount) AS DOUBLE) / nullif(count(s.mrr_amount), 0) AS mrr_amount,
       CASE WHEN a.churn_flag THEN 'Churned' ELSE 'Active' END AS status
FROM subscriptions s LEFT JOIN accounts a ON s.account_id = a.account_id
WHERE s.plan_tier IS NOT NULL AND a.churn_flag IS NOT NULL
GROUP BY 1, 2
