-- Silver orders (without the record hash); the courier key is read as an integer.
SELECT order_id, driver_id, user_key, restaurant_key, payment_key, rating_key, total_amount,
       order_datetime, CAST(order_datetime AS DATE) AS order_date, hour(order_datetime) AS order_hour,
       dayname(order_datetime) AS order_day_of_week, month(order_datetime) AS order_month,
       year(order_datetime) AS order_year,
       coalesce(dayofweek(order_datetime) IN (0, 6), false) AS is_weekend,
       time_period,
       CASE time_period WHEN 'Night' THEN 'Low' WHEN 'Morning' THEN 'High' WHEN 'Afternoon' THEN 'High' ELSE 'Medium' END AS delivery_urgency,
       CASE WHEN total_amount <= 20 THEN 'Low' WHEN total_amount <= 50 THEN 'Medium' WHEN total_amount <= 100 THEN 'High' ELSE 'Premium' END AS order_value_category,
       CASE WHEN total_amount <= 30 THEN 'Small' WHEN total_amount <= 80 THEN 'Medium' ELSE 'Large' END AS order_size_category,
       is_valid,
       CASE WHEN is_valid THEN 100 WHEN driver_id IS NULL THEN 60 WHEN total_amount <= 0 THEN 50 ELSE 90 END AS quality_score,
       'kafka_orders' AS data_source,
       (SELECT now FROM clock) AS created_at,
       (SELECT now FROM clock) AS updated_at,
       (SELECT now FROM clock) AS silver_load_timestamp
FROM (
  SELECT *,
         CASE WHEN hour(order_datetime) BETWEEN 6 AND 11 THEN 'Morning'
              WHEN hour(order_datetime) BETWEEN 12 AND 17 THEN 'Afternoon'
              WHEN hour(order_datetime) BETWEEN 18 AND 22 THEN 'Evening' ELSE 'Night' END AS time_period,
         coalesce(order_id IS NOT NULL AND driver_id IS NOT NULL AND order_datetime IS NOT NULL AND total_amount > 0, false) AS is_valid
  FROM (
    SELECT trim(order_id, ' ') AS order_id,
           CASE WHEN regexp_full_match(trim(driver_key, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(driver_key, ' ') AS INTEGER) END AS driver_id,
           trim(driver_key, ' ') AS driver_key,
           trim(user_key, ' ') AS user_key, trim(restaurant_key, ' ') AS restaurant_key,
           trim(payment_key, ' ') AS payment_key, trim(rating_key, ' ') AS rating_key,
           TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10, 2)) AS total_amount,
           TRY_CAST(order_date AS TIMESTAMP) AS order_datetime
    FROM order_feed
  )
)
