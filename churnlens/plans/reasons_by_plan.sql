-- Churn events matched to accounts per plan tier and reason code.
SELECT a.plan_tier, e.reason_code, count(*) AS count
FROM churn_events e JOIN accounts a ON e.account_id = a.account_id
GROUP BY 1, 2
ORDER BY a.plan_tier ASC NULLS LAST, count DESC, e.reason_code ASC NULLS LAST
