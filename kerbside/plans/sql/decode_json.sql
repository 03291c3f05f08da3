SELECT ride_id, status, distance_km, price FROM message_fields
