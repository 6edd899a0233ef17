-- One row per account with its revenue, use, tickets and churn history.
WITH events AS (SELECT DISTINCT churn_event_id, account_id, churn_date, reason_code FROM churn_events),
log AS (SELECT DISTINCT usage_id, subscription_id, usage_date, feature_name, usage_count, error_count FROM feature_usage)
SELECT a.account_id, a.plan_tier, a.churn_flag,
       CAST(date_trunc('month', a.signup_date) AS DATE) AS cohort_month,
       coalesce(s.subscriptions, 0) AS subscriptions,
       coalesce(s.churned, 0) AS churned_subscriptions,
       CAST(coalesce(s.mrr, 0) AS DECIMAL(38,2)) AS active_mrr,
       CAST(coalesce(u.uses, 0) AS BIGINT) AS total_usage,
       CAST(coalesce(u.errors, 0) AS BIGINT) AS errors,
       coalesce(u.features, 0) AS unique_features,
       u.last_used AS last_usage_date,
       coalesce(t.tickets, 0) AS tickets,
       coalesce(t.escalations, 0) AS escalations,
       t.avg_sat,
       coalesce(e.events, 0) AS churn_events,
       e.last_churn AS last_churn_date,
       (SELECT min(reason_code) FROM events x WHERE x.account_id = a.account_id AND x.churn_date = e.last_churn) AS last_reason
FROM accounts a
LEFT JOIN (
    SELECT account_id, count(*) AS subscriptions, count(*) FILTER (WHERE churn_flag) AS churned,
           sum(mrr_amount) FILTER (WHERE start_date <= DATE '2025-01-01' AND (end_date IS NULL OR end_date > DATE '2025-01-01')) AS mrr
    FROM subscriptions GROUP BY account_id
) s USING (account_id)
LEFT JOIN (
    SELECT account_id, sum(usage_count) AS uses, sum(error_count) AS errors, count(DISTINCT feature_name) AS features, max(usage_date) AS last_used
    FROM log JOIN subscriptions USING (subscription_id) GROUP BY account_id
) u USING (account_id)
LEFT JOIN (
    SELECT account_id, count(*) AS tickets, count(*) FILTER (WHERE escalation_flag) AS escalations, avg(satisfaction_score) AS avg_sat
    FROM support_tickets GROUP BY account_id
) t USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS events, max(churn_date) AS last_churn FROM events GROUP BY account_id) e USING (account_id)
