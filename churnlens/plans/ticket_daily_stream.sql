-- Tickets, escalations and mean satisfaction per submission day and priority.
SELECT CAST(submitted_at AS DATE) AS day, priority, count(*) AS tickets,
       count(*) FILTER (WHERE escalation_flag) AS escalations,
       avg(satisfaction_score) AS avg_satisfaction
FROM support_tickets
GROUP BY 1, 2
