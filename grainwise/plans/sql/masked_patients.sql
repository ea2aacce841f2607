-- Patients with name, identifier and birth date masked.
WITH masked AS (
  SELECT patient_id,
         left(patient_name, 1) || '**** ' || string_split(patient_name, ' ')[2] AS patient_name,
         '***-**-' || right(ssn, 4) AS ssn,
         CAST(date_trunc('year', dob) AS DATE) AS dob,
         gender, ethnicity, insurance_type, plan_name, state, zip_code, enrollment_date
  FROM patients
)
SELECT * FROM masked
