-- Month-over-month MRR bridge by account: new, expansion, contraction, churned.
WITH months AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m)
), accts AS (SELECT DISTINCT account_id FROM subscriptions),
grid AS (SELECT a.account_id, m.month FROM accts a CROSS JOIN months m),
mrr AS (
  SELECT g.account_id, g.month, coalesce(sum(coalesce(s.mrr_amount, 0)), 0) AS c
  FROM grid g LEFT JOIN subscriptions s
    ON s.account_id IS NOT DISTINCT FROM g.account_id
   AND s.start_date <= g.month AND (s.end_date IS NULL OR s.end_date > g.month)
  GROUP BY 1, 2
), pairs AS (
  SELECT month, c, lag(c) OVER (PARTITION BY account_id ORDER BY month) AS p FROM mrr
)
SELECT month,
       CAST(coalesce(sum(c) FILTER (WHERE p = 0 AND c > 0), 0) AS DECIMAL(38, 2)) AS new_mrr,
       CAST(coalesce(sum(c - p) FILTER (WHERE p > 0 AND c > p), 0) AS DECIMAL(38, 2)) AS expansion_mrr,
       CAST(coalesce(sum(p - c) FILTER (WHERE c > 0 AND c < p), 0) AS DECIMAL(38, 2)) AS contraction_mrr,
       CAST(coalesce(sum(p) FILTER (WHERE p > 0 AND c = 0), 0) AS DECIMAL(38, 2)) AS churned_mrr
FROM pairs
WHERE month > DATE '2023-01-01'
GROUP BY 1
ORDER BY 1
