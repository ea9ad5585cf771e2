SELECT driver_id, count(*) AS valid_orders, count(DISTINCT order_id) AS distinct_orders,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue,
       min(order_datetime) AS first_order_at, max(order_datetime) AS last_order_at
FROM silver_orders_resolved WHERE is_valid
GROUP BY driver_id ORDER BY driver_id
