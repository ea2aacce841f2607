-- Support counters over all tickets.
SELECT count(*) FILTER (WHERE status <> 'Resolved') AS open_tickets, avg(csat_score) AS avg_csat,
       avg(resolution_hours) AS avg_resolution_hours
FROM support_tickets
