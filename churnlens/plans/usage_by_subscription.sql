-- Per subscription id in the log: uses, distinct feature names and errors.
SELECT subscription_id,
       CAST(sum(usage_count) AS BIGINT) AS total_usage,
       count(DISTINCT feature_name) AS unique_features,
       CAST(sum(error_count) AS BIGINT) AS errors
FROM feature_usage
GROUP BY subscription_id
