-- Claims that differ between the closes of 2025-09-30 and 2025-12-31.
WITH sent AS (
  SELECT *, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day FROM claim_submissions
), o AS (
  SELECT DISTINCT claim_id, submission_status, paid_amount, denial_reason FROM sent WHERE day <= DATE '2025-09-30'
  QUALIFY submission_seq = max(submission_seq) OVER (PARTITION BY claim_id)
), n AS (
  SELECT DISTINCT claim_id, submission_status, paid_amount, denial_reason FROM sent WHERE day <= DATE '2025-12-31'
  QUALIFY submission_seq = max(submission_seq) OVER (PARTITION BY claim_id)
)
SELECT coalesce(o.claim_id, n.claim_id) AS claim_id,
       CASE WHEN o.claim_id IS NULL THEN 'added' WHEN n.claim_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.submission_status AS old_status, n.submission_status AS new_status,
       o.paid_amount AS old_paid_amount, n.paid_amount AS new_paid_amount,
       o.denial_reason AS old_denial_reason, n.denial_reason AS new_denial_reason,
       coalesce(n.paid_amount, 0) - coalesce(o.paid_amount, 0) AS paid_change
FROM o FULL JOIN n ON o.claim_id = n.claim_id
WHERE o.claim_id IS NULL OR n.claim_id IS NULL
   OR (o.submission_status, o.paid_amount, o.denial_reason) IS DISTINCT FROM (n.submission_status, n.paid_amount, n.denial_reason)
