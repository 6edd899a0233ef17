-- Subscriptions active on each month's first day and their summed MRR.
WITH months AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m)
)
SELECT m.month,
       count(s.subscription_id) AS active_subscriptions,
       CAST(coalesce(sum(s.mrr_amount), 0) AS DECIMAL(38, 2)) AS active_mrr
FROM months m
LEFT JOIN subscriptions s ON s.start_date <= m.month AND (s.end_date IS NULL OR s.end_date > m.month)
GROUP BY 1
ORDER BY 1
