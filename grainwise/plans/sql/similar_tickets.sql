-- Every pair of tickets compared by the words they share.
WITH t AS (
  SELECT ticket_id, list_distinct(regexp_extract_all(lower(min(issue_description)), '[\p{L}\p{Nd}]+')) AS words
  FROM support_tickets GROUP BY ticket_id
), pairs AS (
  SELECT a.ticket_id, b.ticket_id AS other FROM t a JOIN t b ON a.ticket_id <> b.ticket_id
  WHERE len(a.words) > 0 AND 5 * len(list_intersect(a.words, b.words))
        >= 4 * (len(a.words) + len(b.words) - len(list_intersect(a.words, b.words)))
)
SELECT t.ticket_id, count(other) AS similar_tickets, least(t.ticket_id, min(other)) AS first_ticket_id
FROM t LEFT JOIN pairs USING (ticket_id) GROUP BY t.ticket_id
