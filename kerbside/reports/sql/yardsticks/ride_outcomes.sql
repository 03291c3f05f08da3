SELECT DISTINCT driver_id, passenger_id, (status = 'completed')::INT AS completed, ride_id
FROM bronze
WHERE status IN ('completed', 'cancelled') AND driver_id || passenger_id || ride_id IS NOT NULL
