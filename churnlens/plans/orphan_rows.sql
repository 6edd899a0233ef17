-- Child rows whose parent key is NULL or absent from the parent table.
SELECT DISTINCT 'subscriptions' AS table_name, subscription_id AS row_id, account_id AS parent_id
FROM subscriptions s WHERE account_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = s.account_id)
UNION ALL
SELECT DISTINCT 'churn_events', churn_event_id, account_id
FROM churn_events e WHERE account_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = e.account_id)
UNION ALL
SELECT DISTINCT 'feature_usage', usage_id, subscription_id
FROM feature_usage u WHERE subscription_id IS NULL OR NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = u.subscription_id)
UNION ALL
SELECT DISTINCT 'support_tickets', ticket_id, account_id
FROM support_tickets t WHERE account_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
