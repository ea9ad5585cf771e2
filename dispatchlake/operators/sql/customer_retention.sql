SELECT cohort_month, months_since, cohort_size, active_customers,
       ((active_customers * 20000 + cohort_size) // (2 * cohort_size)) / 100.0 AS pct_retained
FROM (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
         count(DISTINCT user_key) AS active_customers
  FROM (
    SELECT user_key, CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(date_trunc('month', min(order_date) OVER (PARTITION BY user_key)) AS DATE) AS cohort_month
    FROM silver_orders WHERE order_date IS NOT NULL AND user_key <> ''
  ) GROUP BY cohort_month, months_since
) JOIN (
  SELECT cohort_month, count(*) AS cohort_size
  FROM (
    SELECT user_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
    FROM silver_orders WHERE order_date IS NOT NULL AND user_key <> '' GROUP BY user_key
  ) GROUP BY cohort_month
) USING (cohort_month)
ORDER BY cohort_month, months_since
