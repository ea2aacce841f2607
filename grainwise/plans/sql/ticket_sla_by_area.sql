-- Tickets resolved within their priority's target hours, per problem area.
WITH single AS (
  SELECT ticket_id, any_value(issue_description) AS d, any_value(lower(trim(priority))) AS p,
         any_value(resolution_hours) AS hours
  FROM support_tickets GROUP BY 1
), timed AS (
  SELECT lower(trim(regexp_replace(d, '(?s)( - | -- | — | \| |: ).*$', ''))) AS issue_area, hours,
         CASE p WHEN 'critical' THEN 8 WHEN 'high' THEN 24 WHEN 'medium' THEN 48 WHEN 'med' THEN 48 WHEN 'low' THEN 96 END AS target
  FROM single
)
SELECT issue_area, count(*) AS tickets, count(hours + target) AS judged_tickets,
       count(*) FILTER (WHERE hours <= target) AS within_target,
       count(*) FILTER (WHERE hours <= target) / NULLIF(CAST(count(hours + target) AS DOUBLE), 0) AS sla_rate
FROM timed GROUP BY 1
