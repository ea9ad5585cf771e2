-- Silver orders with courier keys written as licence numbers resolved to the smallest courier id.
SELECT o.order_id, coalesce(o.driver_id, l.driver_id) AS driver_id, o.total_amount, o.order_datetime,
       coalesce(o.order_id IS NOT NULL AND coalesce(o.driver_id, l.driver_id) IS NOT NULL
                AND o.order_datetime IS NOT NULL AND o.total_amount > 0, false) AS is_valid
FROM (
  SELECT trim(order_id, ' ') AS order_id,
         CASE WHEN regexp_full_match(trim(driver_key, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(driver_key, ' ') AS INTEGER) END AS driver_id,
         trim(driver_key, ' ') AS driver_key,
         TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10, 2)) AS total_amount,
         TRY_CAST(order_date AS TIMESTAMP) AS order_datetime
  FROM order_feed
) o
LEFT JOIN (
  SELECT license_number, TRY_CAST(min(driver_id) AS INTEGER) AS driver_id
  FROM driver_feed WHERE driver_id IS NOT NULL AND license_number IS NOT NULL
  GROUP BY license_number
) l ON o.driver_id IS NULL AND o.driver_key = l.license_number
