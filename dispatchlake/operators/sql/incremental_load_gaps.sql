SELECT f.file_path, f.arrived_at, count(o.source_file) AS row_count,
       count(*) FILTER (WHERE o.source_file IS NOT NULL AND (SELECT count(*) FROM landing_files WHERE feed = 'orders' AND arrived_at AT TIME ZONE 'UTC' <= (SELECT now - INTERVAL 7 DAY FROM clock)) > 0
                          AND (TRY_CAST(o.order_date AS TIMESTAMP) IS NULL OR TRY_CAST(o.order_date AS TIMESTAMP) <= (SELECT now - INTERVAL 7 DAY FROM clock))) AS skipped_rows
FROM (SELECT file_path, arrived_at AT TIME ZONE 'UTC' AS arrived_at FROM landing_files
      WHERE feed = 'orders' AND arrived_at AT TIME ZONE 'UTC' > (SELECT now - INTERVAL 7 DAY FROM clock)) f
LEFT JOIN order_feed o ON o.source_file = f.file_path
GROUP BY f.file_path, f.arrived_at ORDER BY f.file_path
