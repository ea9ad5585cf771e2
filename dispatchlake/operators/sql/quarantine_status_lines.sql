SELECT source_file, line_number, value
FROM status_lines
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN (json_type(value) = 'OBJECT'
  AND NOT regexp_matches(value, ',\s*[}\]]')
  AND coalesce(json_type(value, '$.status_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
  AND coalesce(json_type(value, '$.order_identifier') IN ('VARCHAR', 'NULL'), true)
  AND coalesce(json_type(value, '$.dt_current_timestamp') IN ('VARCHAR', 'NULL'), true)
  AND coalesce(json_type(value, '$.status') IN ('OBJECT', 'NULL'), true)
  AND coalesce(json_type(value, '$.status.status_name') IN ('VARCHAR', 'NULL'), true)
  AND coalesce(json_type(value, '$.status.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)) ELSE false END, false)
ORDER BY source_file, line_number
