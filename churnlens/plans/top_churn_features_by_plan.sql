-- Per subscription plan tier, the ten most used features on churned subscriptions.
WITH t AS (
  SELECT s.plan_tier, u.feature_name, CAST(sum(u.usage_count) AS BIGINT) AS usage_count
  FROM feature_usage u JOIN subscriptions s ON u.subscription_id = s.subscription_id
  WHERE s.churn_flag AND u.feature_name IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY plan_tier ORDER BY usage_count DESC NULLS LAST, feature_name) AS INTEGER) AS rank FROM t
)
SELECT plan_tier, feature_name, rank, usage_count FROM r WHERE rank <= 10
