SELECT ride_id, last(status ORDER BY created_at_ts, stage) AS status,
    min(created_at_ts) AS first_event_ts, max(created_at_ts) AS last_event_ts,
    count(*) AS messages, last(stage ORDER BY created_at_ts, stage) <= 2 AS is_open
FROM (
    SELECT *, list_position(['requested', 'accepted', 'cancelled', 'completed'], status) AS stage
    FROM decoded)
WHERE ride_id IS NOT NULL AND created_at_ts IS NOT NULL AND stage IS NOT NULL
GROUP BY ride_id
