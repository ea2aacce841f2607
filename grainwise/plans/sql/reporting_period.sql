-- The reporting anchor: latest claim date and its month.
WITH anchor AS (SELECT max(claim_date) AS a FROM claims),
period AS (SELECT a AS anchor_date, CAST(date_trunc('month', a) AS DATE) AS month_start,
                  last_day(a) AS month_end, day(a) AS days_elapsed, day(last_day(a)) AS days_in_month FROM anchor)
SELECT * FROM period
