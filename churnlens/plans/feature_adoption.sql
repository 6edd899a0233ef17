-- Share of churned and of active subscriptions with at least one row for each feature.
WITH s AS (SELECT subscription_id, churn_flag FROM subscriptions WHERE churn_flag IS NOT NULL),
sizes AS (SELECT churn_flag, count(*) AS n FROM s GROUP BY 1),
used AS (
  SELECT u.feature_name, s.churn_flag, count(DISTINCT u.subscription_id) AS subscriptions_using
  FROM feature_usage u JOIN s ON u.subscription_id = s.subscription_id
  WHERE u.feature_name IS NOT NULL
  GROUP BY 1, 2
)
SELECT used.feature_name, used.churn_flag, used.subscriptions_using,
       round(CAST(used.subscriptions_using AS DOUBLE) * 100 / sizes.n, 1) AS adoption_pct
FROM used JOIN sizes ON used.churn_flag = sizes.churn_flag
