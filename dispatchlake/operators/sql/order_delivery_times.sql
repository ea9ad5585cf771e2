SELECT order_id, placed_at, delivered_at,
       (epoch_us(delivered_at) - epoch_us(placed_at)) / 60000000.0 AS delivery_minutes
FROM (
  SELECT order_id, min(status_datetime) FILTER (WHERE status_name = 'Order Placed') AS placed_at,
         min(status_datetime) FILTER (WHERE status_name = 'Delivered') AS delivered_at
  FROM silver_status WHERE is_valid GROUP BY order_id
) WHERE placed_at IS NOT NULL AND delivered_at IS NOT NULL
ORDER BY order_id
