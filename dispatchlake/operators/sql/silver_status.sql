-- Silver status events (without the record hash).
SELECT status_id, order_id, status_name, status_datetime,
       CAST(status_datetime AS DATE) AS status_date, hour(status_datetime) AS status_hour,
       dayname(status_datetime) AS status_day_of_week,
       CASE WHEN status_name IN ('Order Placed', 'In Analysis', 'Accepted') THEN 'Initial'
            WHEN status_name IN ('Preparing', 'Ready For Pickup', 'Picked Up') THEN 'Preparation'
            WHEN status_name IN ('Out For Delivery') THEN 'Delivery'
            WHEN status_name IN ('Delivered', 'Completed') THEN 'Final' ELSE 'Unknown' END AS status_category,
       CASE WHEN status_name IN ('Order Placed', 'Delivered') THEN 'High'
            WHEN status_name IN ('Preparing', 'Out For Delivery') THEN 'Medium' ELSE 'Low' END AS status_priority,
       coalesce(hour(status_datetime) BETWEEN 9 AND 18, false) AS is_business_hours,
       (order_id IS NOT NULL AND status_name IS NOT NULL AND status_datetime IS NOT NULL) AS is_valid,
       CASE WHEN order_id IS NOT NULL AND status_name IS NOT NULL AND status_datetime IS NOT NULL THEN 100
            WHEN status_datetime IS NULL THEN 70 ELSE 90 END AS quality_score,
       'kafka_status' AS data_source,
       coalesce(TRY_CAST(dt_current_timestamp AS TIMESTAMP), (SELECT now FROM clock)) AS created_at,
       (SELECT now FROM clock) AS updated_at,
       (SELECT now FROM clock) AS silver_load_timestamp
FROM (
  SELECT status_id, trim(order_identifier, ' ') AS order_id,
         array_to_string(list_transform(string_split(trim(status_status_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS status_name,
         CASE WHEN TRY_CAST(trunc(status_timestamp) AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
              THEN epoch_ms(CAST(trunc(status_timestamp) AS BIGINT)) END AS status_datetime,
         dt_current_timestamp
  FROM status_events
)
