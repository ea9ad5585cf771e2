SELECT d.driver_id, count(*) AS courier_records,
       bool_or(d.driver_id IN (SELECT driver_id FROM silver_orders WHERE driver_id IS NOT NULL)) AS any_orders
FROM silver_drivers d
WHERE d.is_valid AND d.driver_id NOT IN (SELECT driver_id FROM silver_orders WHERE is_valid)
GROUP BY d.driver_id ORDER BY d.driver_id
