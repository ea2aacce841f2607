-- Denied claims per payer, diagnosis group and reason, and their share of the payer's denied claims.
WITH matched AS (
  SELECT c.claim_id, p.insurance_type, lower(trim(s.denial_reason)) AS denial_reason,
         left(upper(replace(replace(c.primary_diagnosis_code, ' ', ''), '.', '')), 3) AS diagnosis_group
  FROM claim_submissions s JOIN claims c USING (claim_id) LEFT JOIN patients p ON c.patient_id = p.patient_id
  WHERE s.submission_status = 'Denied'
), totals AS (
  SELECT insurance_type, count(DISTINCT claim_id) AS claims FROM matched GROUP BY 1
)
SELECT m.insurance_type, diagnosis_group, denial_reason, count(DISTINCT claim_id) AS denied_claims,
       count(DISTINCT claim_id) / CAST(any_value(t.claims) AS DOUBLE) AS payer_share
FROM matched m JOIN totals t ON m.insurance_type IS NOT DISTINCT FROM t.insurance_type
GROUP BY 1, 2, 3
