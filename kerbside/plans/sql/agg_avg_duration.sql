SELECT status, avg(ride_duration_minutes) AS avg_ride_duration_minutes FROM silver GROUP BY ALL
