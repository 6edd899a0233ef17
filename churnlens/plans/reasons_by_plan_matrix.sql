-- Plan tier by reason code counts, one column per listed reason.
SELECT a.plan_tier,
       count(*) FILTER (WHERE e.reason_code = 'features') AS features,
       count(*) FILTER (WHERE e.reason_code = 'pricing') AS pricing,
       count(*) FILTER (WHERE e.reason_code = 'support') AS support,
       count(*) FILTER (WHERE e.reason_code = 'budget') AS budget,
       count(*) FILTER (WHERE e.reason_code = 'competitor') AS competitor,
       count(*) FILTER (WHERE e.reason_code = 'unknown') AS unknown
FROM churn_events e JOIN accounts a ON e.account_id = a.account_id
GROUP BY 1
