-- With no filter selected every account row is kept.
SELECT account_id, account_name, industry, country, signup_date, referral_source, plan_tier, seats,
       is_trial, churn_flag
FROM accounts
