-- Tickets per priority as spelled.
SELECT priority, count(*) AS ticket_count FROM support_tickets GROUP BY priority
