-- Stand-in billed amount from the key and the procedure.
WITH b AS (
  SELECT c.claim_id, c.procedure_id, p.is_surgical, p.procedure_category,
         round(50 + 0.5 * ((31 * c.claim_id) % 5000) + 10 * ((7 * c.claim_id) % 100), 2) AS base_amount
  FROM claims c JOIN procedures p ON c.procedure_id = p.procedure_id
)
SELECT claim_id, procedure_id, base_amount,
       round(CASE WHEN is_surgical THEN base_amount * 8 + 5000
                  WHEN procedure_category = 'Emergency' THEN base_amount * 3 + 800
                  WHEN procedure_category = 'Radiology' THEN base_amount * 1.5 + 200
                  WHEN procedure_category = 'Lab' THEN base_amount * 0.2 + 20
                  ELSE base_amount + 100 END, 2) AS billed
FROM b
