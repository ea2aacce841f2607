-- Age at each claim and its band, from the real birth date.
SELECT c.claim_id, c.patient_id, c.claim_date, CAST(floor(datediff('day', p.dob, claim_date) / 365.25) AS INTEGER) AS age,
       CASE WHEN CAST(floor(datediff('day', p.dob, claim_date) / 365.25) AS INTEGER) < 18 THEN 'Pediatric (<18)' WHEN CAST(floor(datediff('day', p.dob, claim_date) / 365.25) AS INTEGER) < 40 THEN 'Young Adult (18-39)' WHEN CAST(floor(datediff('day', p.dob, claim_date) / 365.25) AS INTEGER) < 65 THEN 'Adult (40-64)' ELSE 'Senior (65+)' END AS age_group
FROM claims c LEFT JOIN patients p ON c.patient_id = p.patient_id
