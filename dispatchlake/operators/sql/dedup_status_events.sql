SELECT status_id, order_id, status_name, status_datetime, count(*) AS copies
FROM silver_status GROUP BY ALL
ORDER BY status_id NULLS FIRST, order_id NULLS FIRST, status_name NULLS FIRST, status_datetime NULLS FIRST
