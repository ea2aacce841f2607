-- Stand-in stay days from the key and the procedure.
SELECT c.claim_id, c.procedure_id,
       CASE WHEN p.is_surgical THEN 1 + c.claim_id % 7
            WHEN p.procedure_category = 'Inpatient' THEN 1 + c.claim_id % 5 ELSE 0 END AS stay_days
FROM claims c JOIN procedures p ON c.procedure_id = p.procedure_id
