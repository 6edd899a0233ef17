-- Per account id in the tickets: count, mean score, escalations.
SELECT account_id, count(*) AS ticket_count, avg(satisfaction_score) AS avg_sat,
       CAST(sum(CAST(escalation_flag AS INTEGER)) AS BIGINT) AS escalations
FROM support_tickets
GROUP BY account_id
