SELECT DISTINCT ride_id FROM bronze WHERE ride_id IS NOT NULL
