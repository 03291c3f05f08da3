WITH rides AS (
    SELECT driver_id, ride_id, min(start_time_ts) AS ride_start, max(end_time_ts) AS ride_end
    FROM trips
    GROUP BY ALL
)
SELECT a.*, count(*) AS overlapping_rides
FROM rides a JOIN rides b ON a.driver_id = b.driver_id
WHERE a.ride_id <> b.ride_id AND a.ride_start < b.ride_end AND b.ride_start < a.ride_end
GROUP BY ALL
