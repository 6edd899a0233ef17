-- Pearson correlation of usage and support signals with the churn flags.
WITH usage_signals AS (
    SELECT subscription_id, sum(usage_count) AS total_usage, count(DISTINCT feature_name) AS unique_features, sum(error_count) AS errors
    FROM feature_usage GROUP BY subscription_id
),
ticket_signals AS (
    SELECT account_id, count(*) AS ticket_count, avg(satisfaction_score) AS avg_sat, sum(CAST(escalation_flag AS INTEGER)) AS escalations
    FROM support_tickets GROUP BY account_id
),
pairs AS (
    UNPIVOT (
        SELECT CAST(churn_flag AS INTEGER) AS flag, CAST(total_usage AS DOUBLE) AS total_usage,
               CAST(unique_features AS DOUBLE) AS unique_features, CAST(errors AS DOUBLE) AS errors
        FROM usage_signals JOIN subscriptions USING (subscription_id)
    ) ON total_usage, unique_features, errors INTO NAME signal VALUE value
    UNION ALL
    UNPIVOT (
        SELECT CAST(churn_flag AS INTEGER) AS flag, CAST(ticket_count AS DOUBLE) AS ticket_count,
               avg_sat, CAST(escalations AS DOUBLE) AS escalations
        FROM ticket_signals JOIN accounts USING (account_id)
    ) ON ticket_count, avg_sat, escalations INTO NAME signal VALUE value
)
SELECT s.signal,
       count(p.value) AS pairs,
       CASE WHEN min(p.value) < max(p.value) AND min(p.flag) < max(p.flag) THEN corr(p.value, p.flag) END AS correlation
FROM (SELECT unnest(['total_usage', 'unique_features', 'errors', 'ticket_count', 'avg_sat', 'escalations']) AS signal) s
LEFT JOIN pairs p ON p.signal = s.signal AND p.flag IS NOT NULL
GROUP BY s.signal
