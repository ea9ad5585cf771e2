-- Silver drivers (without the record hash).
SELECT driver_id, full_name, first_name, last_name, phone_number, vehicle_type, vehicle_category,
       vehicle_make, vehicle_model, vehicle_year, vehicle_age_years, experience_level, city, country,
       license_number,
       CASE WHEN is_valid AND digits IS NOT NULL AND vehicle_make IS NOT NULL AND city IS NOT NULL THEN 'Complete'
            WHEN is_valid THEN 'Partial' ELSE 'Incomplete' END AS driver_profile_completeness,
       is_valid,
       CASE WHEN is_valid THEN 100 WHEN digits IS NULL THEN 70 WHEN vehicle_age_years > 30 THEN 80 ELSE 90 END AS quality_score,
       'postgres_drivers' AS data_source,
       coalesce(TRY_CAST(dt_current_timestamp AS TIMESTAMP), (SELECT now FROM clock)) AS created_at,
       (SELECT now FROM clock) AS updated_at,
       (SELECT now FROM clock) AS silver_load_timestamp
FROM (
  SELECT *,
         coalesce(driver_id IS NOT NULL AND full_name IS NOT NULL AND full_name <> '' AND length(digits) >= 10
                  AND vehicle_age_years BETWEEN 0 AND 50, false) AS is_valid,
         CASE vehicle_type WHEN 'Car' THEN 'Four Wheeler' WHEN 'Motorcycle' THEN 'Two Wheeler' ELSE 'Other' END AS vehicle_category,
         CASE WHEN vehicle_age_years <= 3 THEN 'New Vehicle' WHEN vehicle_age_years <= 10 THEN 'Experienced' ELSE 'Veteran' END AS experience_level,
         CASE WHEN length(digits) = 11
              THEN '(' || substring(digits, 1, 2) || ') ' || substring(digits, 3, 5) || '-' || substring(digits, 8, 4)
              ELSE digits END AS phone_number
  FROM (
    SELECT TRY_CAST(driver_id AS INTEGER) AS driver_id,
           fn || ' ' || ln AS full_name, fn AS first_name, ln AS last_name,
           regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits,
           CASE WHEN upper(vehicle_type) LIKE '%BIKE%' THEN 'Motorcycle'
                WHEN upper(vehicle_type) LIKE '%CAR%' THEN 'Car'
                WHEN upper(vehicle_type) LIKE '%MOTOR%' THEN 'Motorcycle'
                ELSE array_to_string(list_transform(string_split(vehicle_type, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')
           END AS vehicle_type,
           vehicle_make, vehicle_model, vehicle_year,
           CAST(year((SELECT now FROM clock)) AS BIGINT) - vehicle_year AS vehicle_age_years,
           array_to_string(list_transform(string_split(trim(city, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city,
           upper(trim(country, ' ')) AS country,
           license_number, dt_current_timestamp
    FROM (
      SELECT *,
             array_to_string(list_transform(string_split(trim(first_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS fn,
             array_to_string(list_transform(string_split(trim(last_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS ln
      FROM driver_feed
    )
  )
)
