-- Month-to-date claims measures by facility region.
WITH anchor AS (SELECT max(claim_date) AS a FROM claims),
period AS (SELECT a AS anchor_date, CAST(date_trunc('month', a) AS DATE) AS month_start,
                  last_day(a) AS month_end, day(a) AS days_elapsed, day(last_day(a)) AS days_in_month FROM anchor),
rows AS (SELECT c.*, f.region AS facility_region FROM claims c
         LEFT JOIN facilities f ON c.facility_id = f.facility_id, period
         WHERE c.claim_date BETWEEN period.month_start AND period.anchor_date)
SELECT facility_region, sum(billed_amount) AS total_billed, sum(paid_amount) AS total_paid,
       count(DISTINCT claim_id) AS claim_count,
       CAST(count(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied') AS DOUBLE) / NULLIF(CAST(count(DISTINCT claim_id) AS DOUBLE), 0) AS denial_rate
FROM rows GROUP BY facility_region
