-- Accounts not marked as churned that used less in December 2024 than in the 30 days before.
WITH used AS (
    SELECT account_id,
           coalesce(sum(usage_count) FILTER (WHERE usage_date < DATE '2024-12-02'), 0) AS earlier,
           coalesce(sum(usage_count) FILTER (WHERE usage_date >= DATE '2024-12-02'), 0) AS recent
    FROM (SELECT DISTINCT usage_id, subscription_id, usage_date, usage_count FROM feature_usage)
    JOIN subscriptions USING (subscription_id)
    WHERE usage_date BETWEEN DATE '2024-11-02' AND DATE '2024-12-31'
    GROUP BY account_id
)
SELECT a.account_id,
       CAST(earlier AS BIGINT) AS earlier_usage,
       CAST(recent AS BIGINT) AS recent_usage,
       CASE WHEN earlier <> 0 THEN CAST((earlier - recent) * 100 AS DOUBLE) / CAST(earlier AS DOUBLE) END AS drop_pct
FROM accounts a JOIN used u USING (account_id)
WHERE a.churn_flag IS DISTINCT FROM TRUE AND recent < earlier
