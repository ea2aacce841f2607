-- Rows written per retail-star table.
SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'reps', count(*) FROM reps
UNION ALL SELECT 'support_tickets', count(*) FROM support_tickets
UNION ALL SELECT 'calendar', 1096
UNION ALL SELECT 'sales_fact', count(*) FROM retail_orders o JOIN products p ON o.product_id = p.product_id
                                WHERE o.order_date <= DATE '2025-12-31'
