SELECT ride_id, min(created_at_ts) FILTER (status = 'requested') AS requested_at,
    count(*) FILTER (status = 'cancelled') > 0 AS was_cancelled
FROM bronze
WHERE ride_id IS NOT NULL
GROUP BY ride_id
HAVING requested_at >= '2025-03-24'
