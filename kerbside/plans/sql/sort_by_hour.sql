SELECT row_number() OVER (ORDER BY event_hour NULLS FIRST) AS position, *
FROM (SELECT DISTINCT date_trunc('hour', created_at_ts) AS event_hour FROM silver)
ORDER BY position
