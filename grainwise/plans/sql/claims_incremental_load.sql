-- What each load of received claims changed, from the current rows before and after it.
WITH loads AS (
  SELECT unnest([DATE '2024-12-31', DATE '2025-06-30', DATE '2025-12-31', DATE '2026-12-31']) AS load_date
), spans AS (
  SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS before FROM loads
), rows AS (
  SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM claims
), usable AS (
  SELECT DISTINCT * FROM rows WHERE patient_id IN (SELECT patient_id FROM patients)
    AND procedure_id IN (SELECT procedure_id FROM procedures)
), latest AS (
  SELECT load_date, u.* FROM loads JOIN usable u ON day <= load_date
  QUALIFY received_at = max(received_at) OVER (PARTITION BY load_date, claim_id)
), kept AS (
  SELECT load_date, claim_id, billed_amount, hash(COLUMNS(* EXCLUDE (load_date, day, claim_id, billed_amount))) FROM latest
  QUALIFY count(*) OVER (PARTITION BY load_date, claim_id) = 1
), held AS (
  SELECT load_date, claim_id, billed_amount, CAST(k AS VARCHAR) AS print FROM kept k
), marked AS (
  SELECT load_date, claim_id, billed_amount, replace(print, CAST(load_date AS VARCHAR), '') AS print FROM held
)
SELECT s.load_date,
  (SELECT count(*) FROM rows WHERE day <= s.load_date AND (s.before IS NULL OR day > s.before)) AS received_rows,
  (SELECT count(*) FROM marked a WHERE a.load_date = s.load_date AND NOT EXISTS (SELECT 1 FROM marked b WHERE b.load_date = s.before AND b.claim_id = a.claim_id)) AS added_claims,
  (SELECT count(*) FROM marked a JOIN marked b USING (claim_id) WHERE a.load_date = s.load_date AND b.load_date = s.before AND a.print <> b.print) AS updated_claims,
  (SELECT count(*) FROM marked b WHERE b.load_date = s.before AND NOT EXISTS (SELECT 1 FROM marked a WHERE a.load_date = s.load_date AND a.claim_id = b.claim_id)) AS removed_claims,
  (SELECT count(*) FROM marked a WHERE a.load_date = s.load_date) AS current_claims,
  (SELECT coalesce(sum(billed_amount), 0) FROM marked a WHERE a.load_date = s.load_date) AS total_billed
FROM spans s
