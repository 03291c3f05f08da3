WITH events AS (
    SELECT DISTINCT ride_id, created_at_ts, status,
        list_position(['requested', 'accepted', 'cancelled', 'completed'], status) AS stage
    FROM bronze
    WHERE ride_id IS NOT NULL AND created_at_ts IS NOT NULL AND stage IS NOT NULL
), moves AS (
    SELECT lag(status) OVER timeline AS from_status, status AS to_status,
        (epoch_us(created_at_ts) - epoch_us(lag(created_at_ts) OVER timeline)) / 1e6 AS elapsed
    FROM events
    WINDOW timeline AS (PARTITION BY ride_id ORDER BY created_at_ts, stage)
)
SELECT from_status, to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS transition_share,
    avg(elapsed) AS avg_seconds
FROM moves
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
