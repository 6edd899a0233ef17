-- Churned subscriptions by the reason of the churn event nearest to their end.
WITH lost AS (
    SELECT subscription_id, account_id, plan_tier, mrr_amount, coalesce(end_date, DATE '2025-01-01') AS ended
    FROM subscriptions WHERE churn_flag
),
reasons AS (
    SELECT l.*, e.reason_code,
           row_number() OVER (
               PARTITION BY subscription_id
               ORDER BY abs(e.churn_date - l.ended) NULLS LAST, e.churn_date, e.reason_code NULLS LAST
           ) AS place
    FROM lost l LEFT JOIN churn_events e ON e.account_id = l.account_id
)
SELECT reason_code, plan_tier, count(*) AS subscriptions, CAST(coalesce(sum(mrr_amount), 0) AS DECIMAL(38,2)) AS lost_mrr
FROM reasons WHERE place = 1
GROUP BY reason_code, plan_tier
