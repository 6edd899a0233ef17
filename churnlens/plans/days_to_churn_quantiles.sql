-- Exact quantiles of days to churn with linear interpolation.
WITH d AS (
  SELECT CAST(datediff('day', a.signup_date, e.churn_date) AS BIGINT) AS v
  FROM churn_events e JOIN accounts a ON e.account_id = a.account_id
  WHERE datediff('day', a.signup_date, e.churn_date) >= 0
), q AS (SELECT quantile_cont(v, [0.1, 0.25, 0.5, 0.75, 0.9]) AS qs FROM d)
SELECT CAST(unnest([0.1, 0.25, 0.5, 0.75, 0.9]) AS DOUBLE) AS p, CAST(unnest(qs) AS DOUBLE) AS days
FROM q
ORDER BY 1
