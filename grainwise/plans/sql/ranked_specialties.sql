-- Specialties ranked by total billed.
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
),
s AS (SELECT specialty, sum(billed_amount) AS total_billed, count(DISTINCT claim_id) AS claim_count
      FROM joined GROUP BY specialty)
SELECT row_number() OVER (ORDER BY total_billed DESC NULLS LAST, specialty ASC NULLS LAST) AS position,
       specialty, total_billed, claim_count
FROM s
