SELECT ride_id, created_at_ts
FROM silver
ORDER BY created_at_ts NULLS FIRST, ride_id NULLS FIRST
LIMIT 20
