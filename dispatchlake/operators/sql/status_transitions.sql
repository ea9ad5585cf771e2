SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT order_id) AS order_count
FROM (
  SELECT order_id, lag(status_name) OVER w AS from_status, status_name AS to_status, row_number() OVER w AS rn
  FROM silver_status WHERE status_datetime IS NOT NULL AND order_id IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY status_datetime ASC NULLS FIRST, status_id ASC NULLS FIRST, status_name ASC NULLS FIRST)
) WHERE rn > 1
GROUP BY from_status, to_status
ORDER BY transition_count DESC, from_status NULLS FIRST, to_status NULLS FIRST
