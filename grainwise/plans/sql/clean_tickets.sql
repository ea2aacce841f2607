-- Tickets with folded priority and parsed timestamps.
SELECT ticket_id, customer_id,
       CASE
  WHEN regexp_full_match(trim(created_at), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d')
  WHEN regexp_full_match(trim(created_at), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)')
    THEN try_strptime(replace(replace(trim(created_at), 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(trim(created_at), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(trim(created_at), '%m/%d/%Y %H:%M')
  END AS created_ts,
       CASE
  WHEN regexp_full_match(trim(resolved_at), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(resolved_at), '%Y-%m-%d')
  WHEN regexp_full_match(trim(resolved_at), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)')
    THEN try_strptime(replace(replace(trim(resolved_at), 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(trim(resolved_at), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(trim(resolved_at), '%m/%d/%Y %H:%M')
  END AS resolved_ts,
       upper(left(trim(priority), 1)) || lower(substr(trim(priority), 2)) AS priority,
       status, issue_description, resolution_hours, csat_score
FROM support_tickets
