-- Use of each feature in the twelve weeks before churn events; copies count once.
WITH churned AS (SELECT DISTINCT churn_event_id, account_id, churn_date FROM churn_events),
used AS (
    SELECT DISTINCT u.usage_id, s.account_id, u.usage_date, u.feature_name, u.usage_count
    FROM feature_usage u JOIN subscriptions s USING (subscription_id)
    WHERE u.feature_name IS NOT NULL
),
hits AS (
    SELECT c.churn_event_id, u.feature_name, u.usage_count, (c.churn_date - u.usage_date + 6) // 7 AS week_before
    FROM churned c JOIN used u USING (account_id)
    WHERE c.churn_date - u.usage_date BETWEEN 1 AND 84
)
SELECT f.feature_name,
       CAST(w.week_before AS INTEGER) AS week_before,
       count(DISTINCT h.churn_event_id) AS events_using,
       CAST(coalesce(sum(h.usage_count), 0) AS BIGINT) AS usage_count
FROM (SELECT DISTINCT feature_name FROM hits) f
CROSS JOIN (SELECT unnest(range(1, 13)) AS week_before) w
LEFT JOIN hits h ON h.feature_name = f.feature_name AND h.week_before = w.week_before
GROUP BY ALL
