SELECT date_trunc('hour', created_at_ts) AS event_hour,
    count(DISTINCT ride_id) FILTER (status = 'requested') AS requested_rides,
    count(DISTINCT passenger_id) FILTER (status = 'requested') AS requesting_passengers,
    count(DISTINCT driver_id) FILTER (status IN ('accepted', 'completed')) AS working_drivers,
    requested_rides / nullif(working_drivers, 0) AS requests_per_driver
FROM bronze
WHERE created_at_ts IS NOT NULL
GROUP BY event_hour
