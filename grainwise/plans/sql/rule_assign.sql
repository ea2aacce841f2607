-- Stand-in quantity, discount and status per distinct order key.
SELECT DISTINCT order_id,
  CASE WHEN order_id % 7 = 0 THEN 5 WHEN order_id % 5 = 0 THEN 3 WHEN order_id % 3 = 0 THEN 2 ELSE 1 END
    AS assigned_quantity,
  CASE WHEN order_id % 10 = 0 THEN 0.20 WHEN order_id % 7 = 0 THEN 0.15 WHEN order_id % 4 = 0 THEN 0.10
       WHEN order_id % 3 = 0 THEN 0.05 ELSE 0.00 END AS assigned_discount,
  CASE WHEN order_id % 25 = 0 THEN 'Cancelled' WHEN order_id % 15 = 0 THEN 'Pending'
       WHEN order_id % 40 = 0 THEN 'Refunded' ELSE 'Completed' END AS assigned_status
FROM retail_orders
