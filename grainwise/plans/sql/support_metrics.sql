-- Ticket measures by priority and status as spelled.
SELECT priority, status, count(*) AS ticket_count, avg(resolution_hours) AS avg_resolution_hours,
       avg(csat_score) AS avg_csat, count(*) FILTER (WHERE status <> 'Resolved') AS open_tickets
FROM support_tickets GROUP BY priority, status
