SELECT ride_id, start_time_ts, distance_km, ride_duration_minutes AS actual_minutes
FROM trips
WHERE distance_km > 0 AND isfinite(distance_km)
