SELECT order_date, count(*) AS order_count, count(*) FILTER (WHERE is_valid) AS valid_orders,
       count(DISTINCT user_key) AS distinct_customers,
       CAST(sum(total_amount) FILTER (WHERE is_valid) AS DECIMAL(20, 2)) AS valid_revenue
FROM silver_orders GROUP BY order_date ORDER BY order_date NULLS FIRST
