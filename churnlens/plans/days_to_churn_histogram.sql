-- Equal-width histogram of days to churn in at most thirty bins.
WITH d AS (
  SELECT CAST(datediff('day', a.signup_date, e.churn_date) AS BIGINT) AS v
  FROM churn_events e JOIN accounts a ON e.account_id = a.account_id
  WHERE datediff('day', a.signup_date, e.churn_date) >= 0
), b AS (
  SELECT min(v) AS lo, greatest(CAST(ceil((max(v) - min(v) + 1) / 30.0) AS BIGINT), 1) AS width FROM d
)
SELECT CAST(b.lo + floor((d.v - b.lo) / b.width) * b.width AS BIGINT) AS bin_start,
       CAST(b.lo + floor((d.v - b.lo) / b.width) * b.width + b.width AS BIGINT) AS bin_end,
       count(*) AS count
FROM d, b
GROUP BY 1, 2
ORDER BY 1
