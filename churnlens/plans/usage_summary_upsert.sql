-- Per-subscription summary over distinct usage rows.
WITH u AS (SELECT DISTINCT * FROM feature_usage)
SELECT subscription_id,
       CAST(sum(usage_count) AS BIGINT) AS total_usage,
       count(DISTINCT feature_name) AS unique_features,
       CAST(sum(error_count) AS BIGINT) AS errors,
       max(usage_date) AS last_usage_date
FROM u
GROUP BY 1
