-- Twelve counts of dirty conditions, zero when clean.
SELECT 'subscriptions' AS table_name, 'orphan_account' AS check_name,
       count(*) FILTER (WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS bad_rows
FROM subscriptions
UNION ALL
SELECT 'churn_events', 'orphan_account',
       count(*) FILTER (WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL))
FROM churn_events
UNION ALL
SELECT 'feature_usage', 'orphan_subscription',
       count(*) FILTER (WHERE subscription_id IS NULL OR subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL))
FROM feature_usage
UNION ALL
SELECT 'support_tickets', 'orphan_account',
       count(*) FILTER (WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL))
FROM support_tickets
UNION ALL
SELECT 'churn_events', 'event_before_signup', count(*)
FROM churn_events e JOIN accounts a ON e.account_id = a.account_id
WHERE e.churn_date < a.signup_date
UNION ALL
SELECT 'subscriptions', 'end_before_start', count(*) FILTER (WHERE end_date < start_date) FROM subscriptions
UNION ALL
SELECT 'subscriptions', 'start_after_as_of', count(*) FILTER (WHERE start_date > DATE '2025-01-01') FROM subscriptions
UNION ALL
SELECT 'churn_events', 'repeated_row', (SELECT count(*) FROM churn_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM churn_events))
UNION ALL
SELECT 'feature_usage', 'repeated_row', (SELECT count(*) FROM feature_usage) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feature_usage))
UNION ALL
SELECT 'accounts', 'null_churn_flag', count(*) FILTER (WHERE churn_flag IS NULL) FROM accounts
UNION ALL
SELECT 'subscriptions', 'without_usage', count(*)
FROM subscriptions s WHERE NOT EXISTS (SELECT 1 FROM feature_usage u WHERE u.subscription_id = s.subscription_id)
UNION ALL
SELECT 'accounts', 'without_tickets', count(*)
FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM support_tickets t WHERE t.account_id = a.account_id)
