-- One row per claim ever denied, from its first denial and its last submission.
WITH denials AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY submission_seq) AS n
  FROM claim_submissions WHERE submission_status = 'Denied'
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY submission_seq DESC) AS n
  FROM claim_submissions
)
SELECT d.claim_id,
       (SELECT count(*) FROM claim_submissions s WHERE s.claim_id = d.claim_id) AS submissions,
       (SELECT count(*) FROM denials s WHERE s.claim_id = d.claim_id) AS denials,
       d.submitted_at AS first_denied_at, lower(trim(d.denial_reason)) AS first_denial_reason,
       l.submission_status AS last_status, l.paid_amount AS last_paid_amount,
       CASE l.submission_status WHEN 'Paid' THEN 'recovered' WHEN 'Denied' THEN 'denied' ELSE 'open' END AS outcome,
       CASE WHEN l.submission_status = 'Paid'
            THEN date_diff('day', CAST(d.submitted_at AS DATE), CAST(l.submitted_at AS DATE)) END AS recovery_days,
       (SELECT max(billed_amount) FROM claims c WHERE c.claim_id = d.claim_id) AS billed_amount
FROM denials d JOIN latest l ON d.claim_id = l.claim_id AND l.n = 1 WHERE d.n = 1
