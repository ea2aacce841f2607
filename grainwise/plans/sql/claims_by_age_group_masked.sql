-- Claims by age band with birth dates masked to 1 January.
WITH masked AS (
  SELECT patient_id,
         left(patient_name, 1) || '**** ' || string_split(patient_name, ' ')[2] AS patient_name,
         '***-**-' || right(ssn, 4) AS ssn,
         CAST(date_trunc('year', dob) AS DATE) AS dob,
         gender, ethnicity, insurance_type, plan_name, state, zip_code, enrollment_date
  FROM patients
),
j AS (SELECT c.*, CASE WHEN CAST(floor(datediff('day', p.dob, claim_date) / 365.25) AS INTEGER) < 18 THEN 'Pediatric (<18)' WHEN CAST(floor(datediff('day', p.dob, claim_date) / 365.25) AS INTEGER) < 40 THEN 'Young Adult (18-39)' WHEN CAST(floor(datediff('day', p.dob, claim_date) / 365.25) AS INTEGER) < 65 THEN 'Adult (40-64)' ELSE 'Senior (65+)' END AS age_group
      FROM claims c LEFT JOIN masked p ON c.patient_id = p.patient_id)
SELECT age_group, count(DISTINCT claim_id) AS claim_count, count(DISTINCT patient_id) AS unique_patients,
       sum(billed_amount) AS total_billed
FROM j GROUP BY age_group
