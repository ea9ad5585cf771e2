-- The feeds' as-of time: latest landing of any file (UTC wall-clock).
SELECT max(arrived_at) AT TIME ZONE 'UTC' AS now FROM landing_files
