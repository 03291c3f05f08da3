SELECT ride_id, count(*) AS copies FROM message_fields GROUP BY ALL
