WITH per_ride AS (
    SELECT ride_id, count(DISTINCT driver_id) AS drivers, count(DISTINCT passenger_id) AS people,
        min(created_at_ts) AS first_event_ts, max(created_at_ts) AS last_event_ts,
        count(DISTINCT stage) FILTER (stage > 2) AS endings
    FROM ride_reports
    GROUP BY ride_id
)
SELECT ride_id, fault, first_event_ts, last_event_ts
FROM rides JOIN per_ride USING (ride_id), LATERAL (VALUES
    ('completed_and_cancelled', endings = 2),
    ('answered_before_request', least(accepted_at, cancelled_at, completed_at) < requested_at),
    ('completed_before_acceptance', completed_at < accepted_at),
    ('several_drivers', drivers > 1),
    ('several_passengers', people > 1)) AS checks(fault, found)
WHERE found
