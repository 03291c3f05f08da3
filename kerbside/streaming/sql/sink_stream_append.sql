SELECT ride_id, status, price FROM message_fields
