-- Inpatient stay days per facility and claim month against bed capacity, latest claim versions only.
WITH latest AS (
  SELECT * FROM claims
  QUALIFY row_number() OVER (
    PARTITION BY claim_id ORDER BY received_at DESC NULLS LAST, facility_id DESC NULLS LAST,
      claim_date DESC NULLS LAST, length_of_stay_days DESC NULLS LAST) = 1
), m AS (
  SELECT facility_id, CAST(date_trunc('month', claim_date) AS DATE) AS month,
         CAST(sum(length_of_stay_days) AS BIGINT) AS stay_days,
         count(*) FILTER (WHERE length_of_stay_days > 0) AS inpatient_rows
  FROM latest WHERE facility_id IS NOT NULL GROUP BY 1, 2
)
SELECT m.facility_id, f.facility_name, f.facility_type, m.month, f.bed_count, m.stay_days,
       m.inpatient_rows,
       CAST(m.stay_days AS DOUBLE) / NULLIF(CAST(f.bed_count AS DOUBLE) * day(last_day(m.month)), 0) AS utilization
FROM m JOIN facilities f ON m.facility_id = f.facility_id
