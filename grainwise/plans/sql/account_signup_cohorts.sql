-- Star revenue and buyers by signup month and order year.
WITH priced AS (
  SELECT o.customer_id, o.rep_id, o.order_date,
         round(o.quantity * p.list_price * (1 - o.discount_pct), 2) AS revenue
  FROM retail_orders o JOIN products p ON o.product_id = p.product_id
  WHERE o.order_date <= DATE '2025-12-31'
), cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', CASE
      WHEN regexp_full_match(trim(signup_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(signup_date), '%Y-%m-%d')
      WHEN regexp_full_match(trim(signup_date), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)')
        THEN try_strptime(left(trim(signup_date), 10), '%Y-%m-%d')
      WHEN regexp_full_match(trim(signup_date), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(signup_date), '%m/%d/%Y')
      WHEN regexp_full_match(trim(signup_date), '\d{4}/\d{2}/\d{2}') THEN try_strptime(trim(signup_date), '%Y/%m/%d')
    END) AS DATE) AS cohort_month
  FROM accounts
)
SELECT c.cohort_month, year(pr.order_date) AS year, sum(pr.revenue) AS total_revenue,
       count(DISTINCT pr.customer_id) AS buyers, count(*) AS order_count
FROM priced pr JOIN reps r ON pr.rep_id = r.rep_id JOIN cohorts c ON pr.customer_id = c.customer_id
GROUP BY 1, 2
