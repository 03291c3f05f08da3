WITH events AS (
    SELECT DISTINCT ride_id, created_at_ts, status,
        list_position(['requested', 'accepted', 'cancelled', 'completed'], status) AS stage
    FROM bronze
    WHERE ride_id IS NOT NULL AND created_at_ts IS NOT NULL AND stage IS NOT NULL
), changes AS (
    SELECT * FROM events
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY ride_id ORDER BY created_at_ts, stage)
)
SELECT ride_id, (row_number() OVER timeline)::INT AS version, status, created_at_ts AS valid_from,
    lead(created_at_ts) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY ride_id ORDER BY created_at_ts, stage)
