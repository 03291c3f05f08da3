WITH events AS (SELECT * EXCLUDE (partition_id, message_offset, message_ts) FROM decoded)
SELECT DISTINCT * FROM events WHERE ride_id IS NOT NULL
UNION ALL
SELECT * FROM events WHERE ride_id IS NULL
