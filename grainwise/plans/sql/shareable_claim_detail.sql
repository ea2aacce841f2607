-- Claim rows at the first level of detail that 11 patients share.
WITH r AS (
  SELECT row_number() OVER () AS id, c.patient_id, c.procedure_id, c.claim_status, c.billed_amount, c.paid_amount, p.state,
         CAST(floor((c.claim_date - p.dob) / 365.25) AS INT) AS years,
         strftime(c.claim_date, '%Y-%m') AS month, strftime(c.claim_date, '%Y') AS year
  FROM claims c LEFT JOIN patients p USING (patient_id)
), d AS (
  SELECT *, CAST(years AS VARCHAR) AS age,
         CASE WHEN years < 18 THEN 'Pediatric (<18)' WHEN years < 40 THEN 'Young Adult (18-39)'
              WHEN years < 65 THEN 'Adult (40-64)' ELSE 'Senior (65+)' END AS age_group
  FROM r
), n1 AS (SELECT age, state, month FROM d GROUP BY ALL HAVING count(DISTINCT patient_id) >= 11
), d1 AS (SELECT d.*, EXISTS (SELECT 1 FROM n1 WHERE n1.age IS NOT DISTINCT FROM d.age AND n1.state IS NOT DISTINCT FROM d.state AND n1.month = d.month) AS ok FROM d
), r2 AS (SELECT * EXCLUDE ok FROM d1 WHERE NOT ok
), n2 AS (SELECT age_group, state, month FROM r2 GROUP BY ALL HAVING count(DISTINCT patient_id) >= 11
), d2 AS (SELECT r2.*, EXISTS (SELECT 1 FROM n2 WHERE n2.age_group = r2.age_group AND n2.state IS NOT DISTINCT FROM r2.state AND n2.month = r2.month) AS ok FROM r2
), r3 AS (SELECT * EXCLUDE ok FROM d2 WHERE NOT ok
), n3 AS (SELECT age_group, state, year FROM r3 GROUP BY ALL HAVING count(DISTINCT patient_id) >= 11
), d3 AS (SELECT r3.*, EXISTS (SELECT 1 FROM n3 WHERE n3.age_group = r3.age_group AND n3.state IS NOT DISTINCT FROM r3.state AND n3.year = r3.year) AS ok FROM r3
), r4 AS (SELECT * EXCLUDE ok FROM d3 WHERE NOT ok
), n4 AS (SELECT age_group, year FROM r4 GROUP BY ALL HAVING count(DISTINCT patient_id) >= 11
), released AS (
  SELECT 1 AS level, age, state, month AS period, * EXCLUDE (age, state) FROM d1 WHERE ok
  UNION ALL BY NAME SELECT 2 AS level, age_group AS age, state, month AS period, * EXCLUDE (age, state) FROM d2 WHERE ok
  UNION ALL BY NAME SELECT 3 AS level, age_group AS age, state, year AS period, * EXCLUDE (age, state) FROM d3 WHERE ok
  UNION ALL BY NAME SELECT 4 AS level, age_group AS age, CAST(NULL AS VARCHAR) AS state, year AS period, * EXCLUDE (age, state)
  FROM r4 WHERE EXISTS (SELECT 1 FROM n4 WHERE n4.age_group = r4.age_group AND n4.year = r4.year)
)
SELECT level, age, state, period, procedure_category, claim_status, billed_amount, paid_amount
FROM released LEFT JOIN procedures USING (procedure_id)
