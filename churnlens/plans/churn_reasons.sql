-- Churn event rows per reason code and share of all rows.
SELECT reason_code,
       count(*) AS count,
       round(CAST(count(*) AS DOUBLE) * 100 / CAST(sum(count(*)) OVER () AS DOUBLE), 1) AS pct
FROM churn_events
GROUP BY reason_code
ORDER BY count DESC, reason_code ASC NULLS LAST
