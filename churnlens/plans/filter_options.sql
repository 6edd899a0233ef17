-- Distinct values offered by the three filters.
SELECT DISTINCT 'plan_tier' AS dimension, plan_tier AS value FROM accounts
UNION ALL SELECT DISTINCT 'country', country FROM accounts
UNION ALL SELECT DISTINCT 'referral_source', referral_source FROM accounts
