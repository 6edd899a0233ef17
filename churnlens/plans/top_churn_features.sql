-- The ten features with the most uses on churned subscriptions.
SELECT u.feature_name, CAST(sum(u.usage_count) AS BIGINT) AS usage_count
FROM feature_usage u JOIN subscriptions s ON u.subscription_id = s.subscription_id
WHERE s.churn_flag AND u.feature_name IS NOT NULL
GROUP BY u.feature_name
ORDER BY usage_count DESC NULLS LAST, u.feature_name
LIMIT 10
