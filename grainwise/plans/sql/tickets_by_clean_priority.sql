-- Tickets per folded priority with the raw spellings merged.
SELECT upper(left(trim(priority), 1)) || lower(substr(trim(priority), 2)) AS priority,
       count(*) AS ticket_count, count(DISTINCT priority) AS spellings
FROM support_tickets GROUP BY 1
