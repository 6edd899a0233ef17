-- Account churn for every combination of the three segment columns with subtotals.
SELECT plan_tier, country, referral_source,
       grouping(plan_tier) = 1 AS plan_all,
       grouping(country) = 1 AS country_all,
       grouping(referral_source) = 1 AS referral_all,
       count(*) FILTER (WHERE churn_flag) AS churned,
       count(*) AS total,
       round(avg(CAST(churn_flag AS DOUBLE)) * 100, 1) AS churn_rate
FROM accounts
GROUP BY CUBE (plan_tier, country, referral_source)
