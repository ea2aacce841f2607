-- Stand-in status and readmission flag per distinct claim key.
SELECT DISTINCT claim_id,
       CASE WHEN (7 * claim_id) % 100 < 70 THEN 'Paid' WHEN (7 * claim_id) % 100 < 82 THEN 'Denied'
            WHEN (7 * claim_id) % 100 < 92 THEN 'Pending' WHEN (7 * claim_id) % 100 < 97 THEN 'Under Review'
            ELSE 'Appealed' END AS assigned_status,
       (41 * claim_id) % 100 < 5 AS assigned_readmission
FROM claims
