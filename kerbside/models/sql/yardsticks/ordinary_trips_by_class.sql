SELECT vehicle_class, distance_km, ride_duration_minutes, price
FROM trips LEFT JOIN driver_pool USING (driver_id)
WHERE distance_km BETWEEN 1 AND 15 AND price BETWEEN 5 AND 40
    AND ride_duration_minutes BETWEEN 3 AND 30
