SELECT status, avg(distance_km) AS avg_distance_km FROM silver GROUP BY ALL
