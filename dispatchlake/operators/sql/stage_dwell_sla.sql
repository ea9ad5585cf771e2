SELECT status_name, count(*) AS orders_entered, count(*) FILTER (WHERE has_left) AS orders_left,
       count(*) FILTER (WHERE has_left AND dwell <= 15) AS orders_in_target,
       CASE WHEN orders_left > 0 THEN ((orders_in_target * 20000 + orders_left) // (2 * orders_left)) / 100.0 END AS pct_in_target
FROM (
  SELECT order_id, status_name, coalesce(sum(minutes), 0) AS dwell,
         coalesce(bool_or(followed AND next_name IS DISTINCT FROM status_name), false) AS has_left
  FROM (
    SELECT order_id, status_name, lead(status_name) OVER w AS next_name,
           lead(true, 1, false) OVER w AS followed,
           date_diff('minute', status_datetime, lead(status_datetime) OVER w) AS minutes
    FROM silver_status WHERE status_datetime IS NOT NULL AND order_id IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY status_datetime ASC NULLS FIRST, status_id ASC NULLS FIRST, status_name ASC NULLS FIRST)
  ) GROUP BY order_id, status_name
)
GROUP BY status_name ORDER BY status_name NULLS FIRST
