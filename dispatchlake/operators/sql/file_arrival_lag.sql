SELECT f.file_path, f.feed, f.arrived_at, coalesce(p.n, 0) AS row_count, p.newest AS newest_event_at,
       (epoch_us(f.arrived_at) - epoch_us(p.newest)) / 60000000.0 AS lag_minutes
FROM (SELECT file_path, feed, arrived_at AT TIME ZONE 'UTC' AS arrived_at FROM landing_files WHERE feed IN ('orders', 'status')) f
LEFT JOIN (
  SELECT source_file, 'orders' AS feed, count(*) AS n, max(TRY_CAST(order_date AS TIMESTAMP)) AS newest FROM order_feed GROUP BY source_file
  UNION ALL
  SELECT source_file, 'status', count(*),
         max(CASE WHEN TRY_CAST(trunc(status."timestamp") AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                  THEN epoch_ms(CAST(trunc(status."timestamp") AS BIGINT)) END)
  FROM status_feed GROUP BY source_file
) p ON f.file_path = p.source_file AND f.feed = p.feed
ORDER BY f.file_path
