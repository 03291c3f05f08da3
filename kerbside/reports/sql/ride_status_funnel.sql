WITH requests AS (
    SELECT ride_id, min(created_at_ts) AS requested_at
    FROM bronze
    WHERE status = 'requested' AND ride_id IS NOT NULL AND created_at_ts IS NOT NULL
    GROUP BY ALL
), accepted AS (
    SELECT ride_id, requested_at,
        min(created_at_ts) FILTER (status = 'accepted' AND created_at_ts >= requested_at)
            AS accepted_at
    FROM requests JOIN bronze USING (ride_id)
    GROUP BY ride_id, requested_at
), rides AS (
    SELECT requested_at, accepted_at,
        bool_or(status = 'completed' AND created_at_ts >= accepted_at) AS completed,
        bool_or(status = 'cancelled' AND created_at_ts >= requested_at) AS cancelled
    FROM accepted JOIN bronze USING (ride_id)
    GROUP BY ride_id, requested_at, accepted_at
)
SELECT requested_at::DATE AS request_date, count(*) AS requested_rides,
    count(accepted_at) AS accepted_rides, count(*) FILTER (completed) AS completed_rides,
    count(*) FILTER (cancelled) AS cancelled_rides,
    avg((epoch_us(accepted_at) - epoch_us(requested_at)) / 1e6) AS avg_wait_seconds
FROM rides
GROUP BY request_date
