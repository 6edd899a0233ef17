-- Churn rate per segment column and value, as one long table.
SELECT 'plan_tier' AS dimension, plan_tier AS value,
       count(*) FILTER (WHERE churn_flag) AS churned, count(*) AS total,
       round(avg(CAST(churn_flag AS DOUBLE)) * 100, 1) AS churn_rate
FROM accounts GROUP BY plan_tier
UNION ALL
SELECT 'country', country, count(*) FILTER (WHERE churn_flag), count(*),
       round(avg(CAST(churn_flag AS DOUBLE)) * 100, 1)
FROM accounts GROUP BY country
UNION ALL
SELECT 'referral_source', referral_source, count(*) FILTER (WHERE churn_flag), count(*),
       round(avg(CAST(churn_flag AS DOUBLE)) * 100, 1)
FROM accounts GROUP BY referral_source
