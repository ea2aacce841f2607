-- Overlapping and adjoining stays by their days: an episode is a run of days in care.
WITH stays AS (
  SELECT DISTINCT patient_id, claim_id, facility_id, claim_date, discharge_date FROM claims
  WHERE length_of_stay_days > 0 AND discharge_date >= claim_date
), days AS (
  SELECT DISTINCT patient_id, CAST(unnest(generate_series(claim_date, discharge_date, INTERVAL 1 DAY)) AS DATE) AS day FROM stays
), runs AS (
  SELECT patient_id, day, day - CAST(row_number() OVER (PARTITION BY patient_id ORDER BY day) AS INT) AS run FROM days
), episodes AS (
  SELECT patient_id, min(day) AS first_day, max(day) AS last_day FROM runs GROUP BY patient_id, run
), billed AS (
  SELECT patient_id, first_day, sum(amount) AS total FROM (
    SELECT e.patient_id, first_day, claim_id, max(billed_amount) AS amount
    FROM episodes e JOIN claims c ON c.patient_id = e.patient_id AND c.claim_date BETWEEN first_day AND last_day
    GROUP BY ALL) GROUP BY ALL
)
SELECT e.patient_id, e.first_day AS episode_start, last_day AS episode_end,
       CAST(last_day - e.first_day AS INT) + 1 AS episode_days,
       count(DISTINCT claim_id) AS stay_claims, count(DISTINCT facility_id) AS facilities, any_value(total) AS total_billed
FROM episodes e
JOIN stays s ON s.patient_id = e.patient_id AND s.claim_date BETWEEN e.first_day AND last_day
JOIN billed b ON b.patient_id = e.patient_id AND b.first_day = e.first_day
GROUP BY e.patient_id, e.first_day, last_day
