-- Ticket measures by creation text, priority and status.
SELECT created_at, priority, status, count(*) AS ticket_count, avg(resolution_hours) AS avg_resolution_hours,
       avg(csat_score) AS avg_csat, count(*) FILTER (WHERE status <> 'Resolved') AS open_tickets
FROM support_tickets GROUP BY created_at, priority, status
