SELECT driver_id, avg(price) AS avg_price, avg(distance_km) AS avg_distance_km,
    avg(ride_duration_minutes) AS avg_ride_duration_minutes,
    count(*) FILTER (status = 'completed') / count(*) AS completion_rate
FROM silver
WHERE driver_id IS NOT NULL AND distance_km BETWEEN 1 AND 15 AND price BETWEEN 5 AND 40
    AND ride_duration_minutes BETWEEN 3 AND 30
GROUP BY driver_id
HAVING count(*) >= 5
