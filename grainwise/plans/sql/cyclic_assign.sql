-- Round-robin stand-in foreign keys per distinct claim key.
SELECT DISTINCT claim_id, claim_id % 5000 + 1 AS patient_key, claim_id % 15 + 1 AS provider_key,
       claim_id % 25 + 1 AS procedure_key, claim_id % 15 + 1 AS facility_key
FROM claims
