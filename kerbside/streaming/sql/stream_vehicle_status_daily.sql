SELECT created_at_ts::DATE AS ride_date, vehicle_class, status, count(*) AS total_rides,
    avg(price) AS avg_price, avg(distance_km) AS avg_distance_km,
    avg(ride_duration_minutes) AS avg_ride_duration_minutes
FROM clean_messages LEFT JOIN driver_pool USING (driver_id)
GROUP BY ALL
