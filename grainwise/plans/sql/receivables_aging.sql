-- Undecided claims at the end of 2025 by payer and days since their first submission.
WITH sent AS (
  SELECT claim_id, arg_min(submitted_at, submission_seq) AS first_sent,
         last(submission_status ORDER BY submission_seq) AS status
  FROM claim_submissions WHERE CAST(submitted_at AS DATE) <= DATE '2025-12-31' GROUP BY 1
), aged AS (
  SELECT claim_id, date_diff('day', CAST(first_sent AS DATE), DATE '2025-12-31') AS age
  FROM sent WHERE status IN ('Pending', 'Under Review', 'Appealed')
), billed AS (
  SELECT claim_id, max(billed_amount) AS amount FROM claims GROUP BY 1
), typed AS (
  SELECT DISTINCT c.claim_id, p.insurance_type FROM claims c LEFT JOIN patients p ON c.patient_id = p.patient_id
)
SELECT insurance_type,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 120 THEN '91-120' ELSE 'over 120' END AS age_band,
       count(*) AS open_claims, sum(amount) AS open_amount
FROM aged JOIN billed USING (claim_id) JOIN typed USING (claim_id) GROUP BY 1, 2
