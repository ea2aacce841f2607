-- Tickets per month of the ISO creation text.
SELECT CAST(date_trunc('month', CASE
  WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}') THEN try_strptime(created_at, '%Y-%m-%d')
  WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)')
    THEN try_strptime(replace(replace(created_at, 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S')
  END) AS DATE) AS month, count(*) AS ticket_count
FROM support_tickets GROUP BY 1
