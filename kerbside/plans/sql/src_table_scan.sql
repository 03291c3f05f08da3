SELECT ride_id, driver_id, status, price FROM bronze
