SELECT row_number() OVER (
    ORDER BY created_at_ts DESC, ride_id, passenger_id, driver_id, status, distance_km, price,
        start_time, end_time, created_at, start_time_ts, end_time_ts)::INT AS position, *
FROM bronze
ORDER BY position
LIMIT 10
