-- Providers with at least 30 claims and a denial rate at least 1.5 times their specialty's.
WITH j AS (
  SELECT c.claim_id, c.claim_status, c.provider_id, p.provider_name, p.specialty
  FROM claims c LEFT JOIN providers p ON c.provider_id = p.provider_id
  WHERE c.provider_id IS NOT NULL
), per_provider AS (
  SELECT provider_id, provider_name, specialty, count(DISTINCT claim_id) AS claim_count,
         count(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied') AS denied_claims,
         CAST(count(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied') AS DOUBLE)
           / NULLIF(CAST(count(DISTINCT claim_id) AS DOUBLE), 0) AS denial_rate
  FROM j GROUP BY provider_id, provider_name, specialty
), per_specialty AS (
  SELECT specialty,
         CAST(count(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied') AS DOUBLE)
           / NULLIF(CAST(count(DISTINCT claim_id) AS DOUBLE), 0) AS specialty_denial_rate
  FROM j GROUP BY specialty
)
SELECT p.provider_id, p.provider_name, p.specialty, p.claim_count, p.denied_claims, p.denial_rate,
       s.specialty_denial_rate, p.denial_rate / NULLIF(s.specialty_denial_rate, 0) AS rate_ratio
FROM per_provider p JOIN per_specialty s ON p.specialty IS NOT DISTINCT FROM s.specialty
WHERE p.claim_count >= 30 AND p.denial_rate > s.specialty_denial_rate
  AND p.denial_rate >= s.specialty_denial_rate * 1.5
