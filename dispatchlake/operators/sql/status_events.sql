-- Parsed status events plus the events of the good raw lines, flattened.
SELECT status_id, order_identifier, status.status_name AS status_status_name,
       status."timestamp" AS status_timestamp, dt_current_timestamp
FROM status_feed
UNION ALL
SELECT CAST(value ->> '$.status_id' AS BIGINT),
       value ->> '$.order_identifier',
       value ->> '$.status.status_name',
       CAST(value ->> '$.status.timestamp' AS DOUBLE),
       value ->> '$.dt_current_timestamp'
FROM (SELECT value FROM status_lines WHERE json_valid(value))
WHERE CASE WHEN json_valid(value) THEN (json_type(value) = 'OBJECT'
  AND NOT regexp_matches(value, ',\s*[}\]]')
  AND coalesce(json_type(value, '$.status_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
  AND coalesce(json_type(value, '$.order_identifier') IN ('VARCHAR', 'NULL'), true)
  AND coalesce(json_type(value, '$.dt_current_timestamp') IN ('VARCHAR', 'NULL'), true)
  AND coalesce(json_type(value, '$.status') IN ('OBJECT', 'NULL'), true)
  AND coalesce(json_type(value, '$.status.status_name') IN ('VARCHAR', 'NULL'), true)
  AND coalesce(json_type(value, '$.status.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)) ELSE false END
