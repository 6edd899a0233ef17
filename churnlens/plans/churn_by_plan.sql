-- Account churn rate by plan tier; ROUND on a double rounds halves away from zero.
SELECT plan_tier,
       count(*) FILTER (WHERE churn_flag) AS churned,
       count(*) AS total,
       round(avg(CAST(churn_flag AS DOUBLE)) * 100, 1) AS churn_rate
FROM accounts
GROUP BY plan_tier
ORDER BY churn_rate DESC NULLS LAST, plan_tier ASC NULLS LAST
