-- Tickets created, resolved and open per day, each day counted from the tickets themselves.
WITH clean AS (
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
), single AS (
  SELECT DISTINCT ticket_id, CAST(created_ts AS DATE) AS c,
         greatest(CAST(created_ts AS DATE), CAST(resolved_ts AS DATE)) AS g, resolved_ts, status FROM clean
), kept AS (
  SELECT ticket_id, c, CASE WHEN resolved_ts IS NOT NULL THEN g END AS r FROM single
  WHERE c IS NOT NULL AND (resolved_ts IS NOT NULL OR coalesce(lower(trim(status)) NOT IN ('resolved', 'closed'), true))
), days AS (
  SELECT CAST(unnest(generate_series(min(c), greatest(max(c), max(r)), INTERVAL 1 DAY)) AS DATE) AS day FROM kept
)
SELECT day, count(*) FILTER (WHERE c = day) AS created_tickets, count(*) FILTER (WHERE r = day) AS resolved_tickets,
       count(*) FILTER (WHERE c <= day AND (r IS NULL OR r > day)) AS open_tickets
FROM days, kept GROUP BY day
