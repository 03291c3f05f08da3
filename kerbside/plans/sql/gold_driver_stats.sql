SELECT driver_id, count(*) AS total_rides, sum(price) AS total_revenue, avg(price) AS avg_price,
    avg(distance_km) AS avg_distance_km, avg(ride_duration_minutes) AS avg_ride_duration_minutes,
    count(*) FILTER (status = 'completed') AS completed_rides,
    completed_rides / total_rides AS completion_rate
FROM silver
GROUP BY driver_id
