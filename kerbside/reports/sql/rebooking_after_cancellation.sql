WITH cancellations AS (
    SELECT passenger_id, ride_id, min(created_at_ts) AS cancelled_at
    FROM bronze
    WHERE status = 'cancelled'
        AND passenger_id IS NOT NULL AND ride_id IS NOT NULL AND created_at_ts IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, r.ride_id AS next_ride_id, r.created_at_ts AS next_requested_at,
    (epoch_us(r.created_at_ts) - epoch_us(cancelled_at)) / 1e6 AS gap_seconds
FROM cancellations c
LEFT JOIN bronze r ON r.passenger_id = c.passenger_id AND r.ride_id <> c.ride_id
    AND r.status = 'requested' AND r.created_at_ts > cancelled_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY c.passenger_id, c.ride_id ORDER BY r.created_at_ts, r.ride_id)
