SELECT ride_id, driver_id, status, start_time, end_time, created_at_ts, ride_duration_minutes,
    CASE WHEN start_time_ts IS NULL THEN 'no_start'
        WHEN end_time_ts IS NULL THEN 'no_end'
        WHEN ride_duration_minutes = 0 THEN 'zero_duration'
        ELSE 'negative_duration' END AS reason
FROM enriched
WHERE (ride_duration_minutes > 0) IS NOT TRUE
