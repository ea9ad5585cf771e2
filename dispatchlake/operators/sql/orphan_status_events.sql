SELECT order_id, count(*) AS event_count, min(status_datetime) AS first_event_at, max(status_datetime) AS last_event_at
FROM silver_status
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM silver_orders WHERE order_id IS NOT NULL)
GROUP BY order_id ORDER BY order_id
