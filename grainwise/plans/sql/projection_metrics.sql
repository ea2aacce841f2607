-- Month-end run rate of billed and paid by facility region.
WITH anchor AS (SELECT max(claim_date) AS a FROM claims),
period AS (SELECT a AS anchor_date, CAST(date_trunc('month', a) AS DATE) AS month_start,
                  last_day(a) AS month_end, day(a) AS days_elapsed, day(last_day(a)) AS days_in_month FROM anchor),
rows AS (SELECT c.*, f.region AS facility_region FROM claims c
         LEFT JOIN facilities f ON c.facility_id = f.facility_id, period
         WHERE c.claim_date BETWEEN period.month_start AND period.anchor_date)
SELECT facility_region, sum(billed_amount) AS mtd_billed, sum(paid_amount) AS mtd_paid,
       CAST(sum(billed_amount) AS DOUBLE) * max(days_in_month) / max(days_elapsed) AS projected_billed,
       CAST(sum(paid_amount) AS DOUBLE) * max(days_in_month) / max(days_elapsed) AS projected_paid
FROM rows, period GROUP BY facility_region
