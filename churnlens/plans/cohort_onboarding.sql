-- Use of the product and tickets in each account's first thirty days, by signup month.
WITH used AS (
    SELECT a.account_id,
           min(u.usage_date - a.signup_date) AS wait,
           count(DISTINCT u.feature_name) AS features,
           sum(u.usage_count) AS uses,
           sum(u.error_count) AS errors
    FROM (SELECT DISTINCT ON (usage_id) * FROM feature_usage) u
    JOIN subscriptions s USING (subscription_id)
    JOIN accounts a ON a.account_id = s.account_id
    WHERE u.usage_date BETWEEN a.signup_date AND a.signup_date + 29
    GROUP BY a.account_id
),
asked AS (
    SELECT a.account_id, count(*) AS tickets, count(*) FILTER (WHERE t.escalation_flag) AS escalations
    FROM support_tickets t JOIN accounts a USING (account_id)
    WHERE CAST(t.submitted_at AS DATE) BETWEEN a.signup_date AND a.signup_date + 29
    GROUP BY a.account_id
)
SELECT CAST(date_trunc('month', a.signup_date) AS DATE) AS cohort_month,
       count(*) AS accounts,
       count(u.account_id) AS activated,
       count(u.account_id) * 100.0::DOUBLE / count(*) AS activation_pct,
       avg(u.wait) AS avg_days_to_first_use,
       avg(u.features) AS avg_features,
       CAST(coalesce(sum(u.uses), 0) AS BIGINT) AS total_usage,
       CAST(coalesce(sum(u.errors), 0) AS BIGINT) AS errors,
       CAST(coalesce(sum(k.tickets), 0) AS BIGINT) AS tickets,
       CAST(coalesce(sum(k.escalations), 0) AS BIGINT) AS escalations
FROM accounts a LEFT JOIN used u USING (account_id) LEFT JOIN asked k USING (account_id)
WHERE a.signup_date IS NOT NULL
GROUP BY 1
