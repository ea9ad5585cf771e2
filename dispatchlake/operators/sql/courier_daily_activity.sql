SELECT driver_id, CAST(order_datetime AS DATE) AS order_date, count(*) AS valid_orders,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue,
       min(order_datetime) AS first_order_at, max(order_datetime) AS last_order_at
FROM silver_orders_resolved WHERE is_valid
GROUP BY 1, 2 ORDER BY 1, 2
