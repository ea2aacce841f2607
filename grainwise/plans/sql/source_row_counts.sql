-- Row count of every source table.
SELECT 'claims' AS table_name, count(*) AS row_count FROM claims
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'providers', count(*) FROM providers
UNION ALL SELECT 'procedures', count(*) FROM procedures
UNION ALL SELECT 'facilities', count(*) FROM facilities
UNION ALL SELECT 'retail_orders', count(*) FROM retail_orders
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'reps', count(*) FROM reps
UNION ALL SELECT 'support_tickets', count(*) FROM support_tickets
UNION ALL SELECT 'budgets', count(*) FROM budgets
UNION ALL SELECT 'metric_catalog', count(*) FROM metric_catalog
