-- Daily usage per feature over on-time rows, each usage_id once.
WITH counted AS (
  SELECT DISTINCT * FROM feature_usage
  WHERE logged_at <= CAST(usage_date AS TIMESTAMP) + INTERVAL 7 DAY
)
SELECT usage_date, feature_name, count(*) AS rows,
       CAST(sum(usage_count) AS BIGINT) AS usage_count, CAST(sum(error_count) AS BIGINT) AS error_count
FROM counted
GROUP BY 1, 2
