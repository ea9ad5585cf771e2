SELECT restaurant_key, order_date, order_count, total_revenue, valid_orders,
       ((valid_orders * 20000 + order_count) // (2 * order_count)) / 100.0 AS pct_valid
FROM (
  SELECT restaurant_key, order_date, count(*) AS order_count,
         CAST(sum(total_amount) AS DECIMAL(20, 2)) AS total_revenue,
         count(*) FILTER (WHERE is_valid) AS valid_orders
  FROM silver_orders GROUP BY restaurant_key, order_date
)
ORDER BY restaurant_key NULLS FIRST, order_date NULLS FIRST
