-- Key report of lookup and fact tables.
SELECT 'claims' AS table_name, 'claim_id' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE claim_id IS NULL) AS null_keys, count(DISTINCT claim_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (WHERE claim_id IS NULL) = 0 AND
       (SELECT count(*) FROM (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1)) = 0 AS passed
FROM claims
UNION ALL
SELECT 'patients' AS table_name, 'patient_id' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE patient_id IS NULL) AS null_keys, count(DISTINCT patient_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (WHERE patient_id IS NULL) = 0 AND
       (SELECT count(*) FROM (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) = 0 AS passed
FROM patients
UNION ALL
SELECT 'providers' AS table_name, 'provider_id' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE provider_id IS NULL) AS null_keys, count(DISTINCT provider_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (WHERE provider_id IS NULL) = 0 AND
       (SELECT count(*) FROM (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) > 1)) = 0 AS passed
FROM providers
UNION ALL
SELECT 'procedures' AS table_name, 'procedure_id' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE procedure_id IS NULL) AS null_keys, count(DISTINCT procedure_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT procedure_id FROM procedures WHERE procedure_id IS NOT NULL GROUP BY procedure_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (WHERE procedure_id IS NULL) = 0 AND
       (SELECT count(*) FROM (SELECT procedure_id FROM procedures WHERE procedure_id IS NOT NULL GROUP BY procedure_id HAVING count(*) > 1)) = 0 AS passed
FROM procedures
UNION ALL
SELECT 'facilities' AS table_name, 'facility_id' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE facility_id IS NULL) AS null_keys, count(DISTINCT facility_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT facility_id FROM facilities WHERE facility_id IS NOT NULL GROUP BY facility_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (WHERE facility_id IS NULL) = 0 AND
       (SELECT count(*) FROM (SELECT facility_id FROM facilities WHERE facility_id IS NOT NULL GROUP BY facility_id HAVING count(*) > 1)) = 0 AS passed
FROM facilities
UNION ALL
SELECT 'retail_orders' AS table_name, 'order_id' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_keys, count(DISTINCT order_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT order_id FROM retail_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (WHERE order_id IS NULL) = 0 AND
       (SELECT count(*) FROM (SELECT order_id FROM retail_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) = 0 AS passed
FROM retail_orders
UNION ALL
SELECT 'accounts' AS table_name, 'customer_id' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_keys, count(DISTINCT customer_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (WHERE customer_id IS NULL) = 0 AND
       (SELECT count(*) FROM (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) = 0 AS passed
FROM accounts
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE product_id IS NULL) AS null_keys, count(DISTINCT product_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (WHERE product_id IS NULL) = 0 AND
       (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) = 0 AS passed
FROM products
UNION ALL
SELECT 'reps' AS table_name, 'rep_id' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE rep_id IS NULL) AS null_keys, count(DISTINCT rep_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT rep_id FROM reps WHERE rep_id IS NOT NULL GROUP BY rep_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (WHERE rep_id IS NULL) = 0 AND
       (SELECT count(*) FROM (SELECT rep_id FROM reps WHERE rep_id IS NOT NULL GROUP BY rep_id HAVING count(*) > 1)) = 0 AS passed
FROM reps
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE ticket_id IS NULL) AS null_keys, count(DISTINCT ticket_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT ticket_id FROM support_tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (WHERE ticket_id IS NULL) = 0 AND
       (SELECT count(*) FROM (SELECT ticket_id FROM support_tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1)) = 0 AS passed
FROM support_tickets
