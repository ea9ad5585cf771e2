SELECT order_id, status_id, status_name, status_category, status_datetime, event_count
FROM (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS event_count,
         row_number() OVER (PARTITION BY order_id ORDER BY status_datetime DESC NULLS LAST, status_id DESC NULLS LAST, status_name DESC NULLS LAST) AS rk,
         count(status_datetime) OVER (PARTITION BY order_id) AS timed
  FROM silver_status WHERE order_id IS NOT NULL
) WHERE rk = 1 AND timed > 0
ORDER BY order_id
