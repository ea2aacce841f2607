-- Stays with another stay of the same patient 1 to 30 days after discharge, per facility.
WITH rows_in AS (
  SELECT * FROM claims WHERE length_of_stay_days > 0 AND discharge_date IS NOT NULL
), stays AS (
  SELECT DISTINCT patient_id, facility_id, claim_date, discharge_date FROM rows_in
), judged AS (
  SELECT *, EXISTS (SELECT 1 FROM stays n WHERE n.patient_id = s.patient_id
    AND n.claim_date BETWEEN s.discharge_date + 1 AND s.discharge_date + 30) AS again
  FROM stays s
)
SELECT j.facility_id, any_value(f.facility_name) AS facility_name, count(*) AS stays,
       count(*) FILTER (WHERE again) AS readmitted_stays,
       count(*) FILTER (WHERE again) / CAST(count(*) AS DOUBLE) AS readmission_rate,
       (SELECT count(DISTINCT claim_id) FROM rows_in r
        WHERE r.is_readmission AND r.facility_id IS NOT DISTINCT FROM j.facility_id) AS recorded_readmissions
FROM judged j LEFT JOIN facilities f ON j.facility_id = f.facility_id GROUP BY j.facility_id
