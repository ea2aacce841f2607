-- Kaplan-Meier share of claims paid by days after service, per payer, as of 2025-12-31.
WITH units AS (
  SELECT claim_id, insurance_type, min(claim_date) AS start
  FROM claims LEFT JOIN patients USING (patient_id) WHERE claim_date <= DATE '2025-12-31' GROUP BY ALL
), paid AS (
  SELECT claim_id, CAST(min(submitted_at) AT TIME ZONE 'UTC' AS DATE) AS paid_on
  FROM claim_submissions WHERE submission_status = 'Paid' GROUP BY claim_id
), timed AS (
  SELECT insurance_type, coalesce(paid_on <= DATE '2025-12-31', FALSE) AS is_paid,
         greatest(CASE WHEN paid_on <= DATE '2025-12-31' THEN paid_on ELSE DATE '2025-12-31' END - start, 0) AS days
  FROM units LEFT JOIN paid USING (claim_id)
), steps AS (
  SELECT insurance_type, days, count(*) FILTER (WHERE is_paid) AS paid,
         sum(count(*)) OVER (PARTITION BY insurance_type ORDER BY days DESC) AS waiting
  FROM timed GROUP BY insurance_type, days
)
SELECT insurance_type, CAST(days AS INT) AS days, waiting, paid,
       1 - product(1 - paid / waiting) OVER (PARTITION BY insurance_type ORDER BY days) AS paid_share
FROM steps WHERE paid > 0
