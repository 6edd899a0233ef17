-- With no filter selected: churn events of existing accounts.
SELECT * FROM churn_events WHERE account_id IN (SELECT account_id FROM accounts)
