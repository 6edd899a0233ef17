-- Typed accounts with the signup cohort month.
SELECT account_id, account_name, industry, country, signup_date, referral_source, plan_tier, seats,
       is_trial, churn_flag, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
FROM accounts
