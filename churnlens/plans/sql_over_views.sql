-- What the five tables hold of each plan tier: accounts and what belongs to them.
WITH owned AS (
    SELECT account_id, count(*) AS subscriptions, sum(mrr_amount) FILTER (WHERE end_date IS NULL) AS open_mrr
    FROM subscriptions GROUP BY account_id
),
uses AS (SELECT subscription_id, sum(usage_count) AS uses FROM feature_usage GROUP BY subscription_id),
used AS (
    SELECT s.account_id, sum(u.uses) AS uses
    FROM uses u JOIN subscriptions s ON s.subscription_id = u.subscription_id GROUP BY s.account_id
),
asked AS (SELECT account_id, count(*) AS tickets FROM support_tickets GROUP BY account_id),
lost AS (SELECT account_id, count(*) AS churn_events FROM churn_events GROUP BY account_id)
SELECT a.plan_tier,
       count(*) AS accounts,
       CAST(coalesce(sum(o.subscriptions), 0) AS BIGINT) AS subscriptions,
       CAST(coalesce(sum(o.open_mrr), 0) AS DECIMAL(38,2)) AS open_mrr,
       CAST(coalesce(sum(u.uses), 0) AS BIGINT) AS total_usage,
       CAST(coalesce(sum(t.tickets), 0) AS BIGINT) AS tickets,
       CAST(coalesce(sum(l.churn_events), 0) AS BIGINT) AS churn_events
FROM accounts a
LEFT JOIN owned o ON o.account_id = a.account_id
LEFT JOIN used u ON u.account_id = a.account_id
LEFT JOIN asked t ON t.account_id = a.account_id
LEFT JOIN lost l ON l.account_id = a.account_id
GROUP BY a.plan_tier
