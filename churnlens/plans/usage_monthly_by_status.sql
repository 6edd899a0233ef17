-- Monthly uses, errors and active subscriptions per subscription churn flag.
SELECT CAST(date_trunc('month', u.usage_date) AS DATE) AS month, s.churn_flag,
       CAST(sum(u.usage_count) AS BIGINT) AS total_usage,
       CAST(sum(u.error_count) AS BIGINT) AS total_errors,
       count(DISTINCT u.subscription_id) AS active_subscriptions
FROM feature_usage u JOIN subscriptions s ON u.subscription_id = s.subscription_id
GROUP BY 1, 2
