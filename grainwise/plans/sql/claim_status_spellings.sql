-- Claim statuses after trimming and case folding, with the raw spellings merged.
WITH f AS (
  SELECT claim_id, claim_status, billed_amount,
         CASE WHEN claim_status IS NULL THEN NULL ELSE
           array_to_string(list_transform(string_split(lower(trim(claim_status)), ' '),
                                          lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')
         END AS status
  FROM claims
)
SELECT status, count(*) AS claim_rows, count(DISTINCT claim_id) AS claim_count,
       count(DISTINCT claim_status) AS spellings,
       count(*) FILTER (WHERE claim_status <> status) AS variant_rows,
       sum(billed_amount) FILTER (WHERE claim_status <> status) AS variant_billed
FROM f GROUP BY status
