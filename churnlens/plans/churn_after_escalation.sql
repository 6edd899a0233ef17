-- Tickets followed by a churn event within 30, 60 and 90 days, escalated or not.
WITH spans AS (SELECT unnest([30, 60, 90]) AS days),
flags AS (SELECT unnest([false, true]) AS escalated),
counted AS (
    SELECT s.days, t.escalation_flag AS escalated,
           EXISTS (
               SELECT 1 FROM churn_events e
               WHERE e.account_id = t.account_id
                 AND e.churn_date - CAST(t.submitted_at AS DATE) BETWEEN 1 AND s.days
           ) AS churned
    FROM support_tickets t CROSS JOIN spans s
    WHERE t.escalation_flag IS NOT NULL AND CAST(t.submitted_at AS DATE) + s.days <= DATE '2024-12-31'
)
SELECT CAST(s.days AS INTEGER) AS days, f.escalated,
       count(c.days) AS tickets,
       count(*) FILTER (WHERE c.churned) AS churned,
       count(*) FILTER (WHERE c.churned) * 100.0::DOUBLE / nullif(count(c.days), 0) AS churn_pct
FROM spans s CROSS JOIN flags f
LEFT JOIN counted c ON c.days = s.days AND c.escalated = f.escalated
GROUP BY s.days, f.escalated
