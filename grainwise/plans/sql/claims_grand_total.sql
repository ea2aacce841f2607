-- One grand-total row with all twenty claims measures.
WITH joined AS (
  SELECT c.*, p.gender, p.ethnicity, p.insurance_type, p.plan_name, p.dob,
         pr.provider_name, pr.specialty, pr.title AS provider_title,
         pc.procedure_name, pc.procedure_category, pc.cpt_code, pc.is_surgical,
         f.facility_name, f.facility_type, f.region AS facility_region, f.state AS facility_state
  FROM claims c
  LEFT JOIN patients p ON c.patient_id = p.patient_id
  LEFT JOIN providers pr ON c.provider_id = pr.provider_id
  LEFT JOIN procedures pc ON c.procedure_id = pc.procedure_id
  LEFT JOIN facilities f ON c.facility_id = f.facility_id
)
SELECT sum(billed_amount) AS total_billed,
       sum(allowed_amount) AS total_allowed,
       sum(paid_amount) AS total_paid,
       sum(patient_responsibility) AS total_patient_responsibility,
       count(DISTINCT claim_id) AS claim_count,
       count(DISTINCT patient_id) AS unique_patients,
       count(DISTINCT provider_id) AS unique_providers,
       CAST(sum(length_of_stay_days) AS BIGINT) AS total_los_days,
       count(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied') AS denied_claims,
       count(DISTINCT claim_id) FILTER (WHERE is_readmission) AS readmission_count,
       count(DISTINCT claim_id) FILTER (WHERE length_of_stay_days > 0) AS inpatient_claims,
       sum(billed_amount) FILTER (WHERE is_surgical) AS surgical_revenue,
       count(DISTINCT claim_id) FILTER (WHERE procedure_category = 'Emergency') AS emergency_claims,
       CAST(sum(billed_amount) AS DOUBLE) / NULLIF(CAST(count(DISTINCT claim_id) AS DOUBLE), 0) AS avg_claim_value,
       CAST(sum(paid_amount) AS DOUBLE) / NULLIF(CAST(sum(billed_amount) AS DOUBLE), 0) AS payment_rate,
       CAST(count(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied') AS DOUBLE) / NULLIF(CAST(count(DISTINCT claim_id) AS DOUBLE), 0) AS denial_rate,
       CAST(sum(patient_responsibility) AS DOUBLE) / NULLIF(CAST(count(DISTINCT claim_id) AS DOUBLE), 0) AS avg_patient_responsibility,
       CAST(CAST(sum(length_of_stay_days) AS BIGINT) AS DOUBLE) / NULLIF(CAST(count(DISTINCT claim_id) FILTER (WHERE length_of_stay_days > 0) AS DOUBLE), 0) AS avg_length_of_stay,
       CAST(count(DISTINCT claim_id) FILTER (WHERE is_readmission) AS DOUBLE) / NULLIF(CAST(count(DISTINCT claim_id) AS DOUBLE), 0) AS readmission_rate,
       CAST(sum(billed_amount) AS DOUBLE) / NULLIF(CAST(count(DISTINCT patient_id) AS DOUBLE), 0) AS revenue_per_patient
FROM joined
