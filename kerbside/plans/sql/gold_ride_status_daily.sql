SELECT created_at_ts::DATE AS ride_date, status, count(*) AS total_rides,
    avg(price) AS avg_price, avg(distance_km) AS avg_distance_km,
    avg(ride_duration_minutes) AS avg_ride_duration_minutes
FROM silver
GROUP BY ALL
ORDER BY ride_date NULLS FIRST, status NULLS FIRST
