-- Account churn rate by referral source; ROUND on a double rounds halves away from zero.
SELECT referral_source,
       count(*) FILTER (WHERE churn_flag) AS churned,
       count(*) AS total,
       round(avg(CAST(churn_flag AS DOUBLE)) * 100, 1) AS churn_rate
FROM accounts
GROUP BY referral_source
ORDER BY churn_rate DESC NULLS LAST, referral_source ASC NULLS LAST
