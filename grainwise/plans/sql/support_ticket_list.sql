-- Ticket list newest first by creation text.
SELECT row_number() OVER (ORDER BY t.created_at DESC NULLS LAST, t.ticket_id ASC) AS position,
       t.ticket_id, a.customer_name, t.priority, t.status, t.issue_description, t.resolution_hours,
       t.csat_score, t.created_at
FROM support_tickets t JOIN accounts a ON t.customer_id = a.customer_id
