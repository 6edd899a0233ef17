-- Account churn rate by country; ROUND on a double rounds halves away from zero.
SELECT country,
       count(*) FILTER (WHERE churn_flag) AS churned,
       count(*) AS total,
       round(avg(CAST(churn_flag AS DOUBLE)) * 100, 1) AS churn_rate
FROM accounts
GROUP BY country
ORDER BY churn_rate DESC NULLS LAST, country ASC NULLS LAST
