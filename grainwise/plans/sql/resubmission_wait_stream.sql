-- Denied submissions with the next submission of the claim, if sent within 180 days.
SELECT d.claim_id, d.submission_seq, d.submitted_at AS denied_at, a.submitted_at AS resubmitted_at,
       a.submission_status AS next_status, epoch_us(a.submitted_at - d.submitted_at) / 3600000000 AS wait_hours
FROM claim_submissions d
LEFT JOIN claim_submissions a ON a.claim_id = d.claim_id AND a.submission_seq = d.submission_seq + 1
  AND epoch_us(a.submitted_at) - epoch_us(d.submitted_at) BETWEEN 0 AND 180 * 86400000000
WHERE d.submission_status = 'Denied'
