-- Claim detail with masked names, inner-joined to all four lookups.
WITH masked AS (
  SELECT patient_id,
         left(patient_name, 1) || '**** ' || string_split(patient_name, ' ')[2] AS patient_name,
         '***-**-' || right(ssn, 4) AS ssn,
         CAST(date_trunc('year', dob) AS DATE) AS dob,
         gender, ethnicity, insurance_type, plan_name, state, zip_code, enrollment_date
  FROM patients
)
SELECT c.claim_id, c.claim_date, c.claim_status, c.billed_amount, c.allowed_amount, c.paid_amount,
       c.patient_responsibility, c.primary_diagnosis_code, c.length_of_stay_days, c.is_readmission,
       p.patient_name, p.gender, p.insurance_type, p.plan_name, p.state AS patient_state,
       pr.provider_name, pr.specialty, pc.procedure_name, pc.procedure_category, pc.cpt_code, pc.is_surgical,
       f.facility_name, f.facility_type, f.region AS facility_region
FROM claims c
JOIN masked p ON c.patient_id = p.patient_id
JOIN providers pr ON c.provider_id = pr.provider_id
JOIN procedures pc ON c.procedure_id = pc.procedure_id
JOIN facilities f ON c.facility_id = f.facility_id
