-- NULL and unmatched lookup ids of claims, per lookup.
SELECT 'patient' AS lookup_name, count(*) AS total_rows,
       count(*) FILTER (WHERE patient_id IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS unmatched_rows,
       sum(billed_amount) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS unmatched_billed
FROM claims
UNION ALL
SELECT 'provider', count(*), count(*) FILTER (WHERE provider_id IS NULL),
       count(*) FILTER (WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)),
       sum(billed_amount) FILTER (WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL))
FROM claims
UNION ALL
SELECT 'procedure', count(*), count(*) FILTER (WHERE procedure_id IS NULL),
       count(*) FILTER (WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM procedures WHERE procedure_id IS NOT NULL)),
       sum(billed_amount) FILTER (WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM procedures WHERE procedure_id IS NOT NULL))
FROM claims
UNION ALL
SELECT 'facility', count(*), count(*) FILTER (WHERE facility_id IS NULL),
       count(*) FILTER (WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM facilities WHERE facility_id IS NOT NULL)),
       sum(billed_amount) FILTER (WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM facilities WHERE facility_id IS NOT NULL))
FROM claims
