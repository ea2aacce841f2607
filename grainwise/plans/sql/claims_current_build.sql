-- Every received claims row by outcome; equal rows are told apart by a row number.
WITH numbered AS (
  SELECT c.*, row_number() OVER (PARTITION BY c) AS copy,
         EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
           AND EXISTS (SELECT 1 FROM procedures q WHERE q.procedure_id = c.procedure_id) AS matched
  FROM (SELECT * FROM claims) c
), single AS (
  SELECT claim_id, max(received_at) AS latest FROM numbered WHERE matched AND copy = 1 GROUP BY 1
), tied AS (
  SELECT n.claim_id, count(*) AS ties FROM numbered n JOIN single s
    ON n.claim_id = s.claim_id AND n.received_at = s.latest
  WHERE matched AND copy = 1 GROUP BY 1
)
SELECT CASE WHEN NOT matched THEN 'unmatched' WHEN copy > 1 THEN 'repeat'
            WHEN received_at < latest THEN 'superseded'
            WHEN ties > 1 THEN 'conflict' ELSE 'current' END AS outcome,
       count(*) AS row_count, count(DISTINCT n.claim_id) AS claim_count,
       sum(billed_amount) AS total_billed
FROM numbered n LEFT JOIN single s ON n.claim_id = s.claim_id LEFT JOIN tied t ON n.claim_id = t.claim_id
GROUP BY 1
