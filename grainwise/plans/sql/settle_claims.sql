-- Stand-in allowed, paid and patient amounts.
WITH r AS (
  SELECT claim_id, claim_status, billed_amount,
         CAST(60 + (17 * claim_id) % 30 AS DECIMAL(6,0)) * 0.01 AS allowed_rate,
         CAST(75 + (23 * claim_id) % 25 AS DECIMAL(6,0)) * 0.01 AS pay_rate,
         CAST(5 + (11 * claim_id) % 15 AS DECIMAL(6,0)) * 0.01 AS share_rate
  FROM claims
)
SELECT claim_id, claim_status, billed_amount,
       round(billed_amount * allowed_rate, 2) AS allowed,
       CASE WHEN claim_status IN ('Denied', 'Pending', 'Under Review') THEN 0
            ELSE round(billed_amount * allowed_rate * pay_rate, 2) END AS paid,
       CASE WHEN claim_status = 'Denied' THEN billed_amount ELSE round(billed_amount * share_rate, 2) END AS patient
FROM r
