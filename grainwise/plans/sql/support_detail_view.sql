-- Tickets with the customer's name.
SELECT t.ticket_id, t.created_at, t.priority, t.status, t.issue_description, t.resolution_hours,
       t.csat_score, a.customer_name
FROM support_tickets t JOIN accounts a ON t.customer_id = a.customer_id
