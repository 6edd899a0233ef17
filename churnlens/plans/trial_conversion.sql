-- Trials by the month of an account's first one, without accounts that paid before.
WITH first AS (
    SELECT account_id, min(start_date) FILTER (WHERE is_trial) AS trial, min(start_date) FILTER (WHERE NOT is_trial) AS paid
    FROM subscriptions GROUP BY account_id
)
SELECT CAST(date_trunc('month', trial) AS DATE) AS trial_month,
       count(*) AS trial_accounts,
       count(paid) AS converted,
       count(paid) * 100.0::DOUBLE / count(*) AS conversion_pct,
       avg(paid - trial) AS avg_days_to_paid
FROM first
WHERE trial IS NOT NULL AND (paid IS NULL OR paid > trial)
GROUP BY 1
