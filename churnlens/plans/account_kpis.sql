-- Account totals and unrounded churn rate over all accounts.
SELECT count(*) AS total,
       count(*) - count(*) FILTER (WHERE churn_flag) AS active,
       count(*) FILTER (WHERE churn_flag) AS churned,
       coalesce(CAST(count(*) FILTER (WHERE churn_flag) AS DOUBLE) * 100 / nullif(count(*), 0), 0.0) AS churn_rate
FROM accounts
