-- What cleaning each table removes, sets aside and recodes.
WITH a AS (SELECT DISTINCT ON (account_id) * FROM accounts),
s AS (SELECT DISTINCT ON (subscription_id) * FROM subscriptions),
kept_s AS (SELECT * FROM s SEMI JOIN a USING (account_id)),
e AS (SELECT DISTINCT ON (churn_event_id) * FROM churn_events),
kept_e AS (SELECT * FROM e SEMI JOIN a USING (account_id)),
u AS (SELECT DISTINCT ON (usage_id) * FROM feature_usage),
t AS (SELECT DISTINCT ON (ticket_id) * FROM support_tickets),
counts AS (
    SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts) AS rows_in, (SELECT count(*) FROM a) AS once,
           (SELECT count(*) FROM a) AS kept, (SELECT count(*) FROM a WHERE country <> upper(trim(country))) AS codes_changed
    UNION ALL
    SELECT 'subscriptions', (SELECT count(*) FROM subscriptions), (SELECT count(*) FROM s), (SELECT count(*) FROM kept_s), 0
    UNION ALL
    SELECT 'churn_events', (SELECT count(*) FROM churn_events), (SELECT count(*) FROM e), (SELECT count(*) FROM kept_e),
           (SELECT count(*) FROM kept_e WHERE reason_code <> lower(trim(reason_code)))
    UNION ALL
    SELECT 'feature_usage', (SELECT count(*) FROM feature_usage), (SELECT count(*) FROM u),
           (SELECT count(*) FROM u SEMI JOIN kept_s USING (subscription_id)), 0
    UNION ALL
    SELECT 'support_tickets', (SELECT count(*) FROM support_tickets), (SELECT count(*) FROM t), (SELECT count(*) FROM t SEMI JOIN a USING (account_id)), 0
)
SELECT table_name, rows_in, rows_in - once AS copies, once - kept AS orphans, kept, codes_changed FROM counts
