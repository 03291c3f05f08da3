SELECT ride_id, date_trunc('hour', created_at_ts) AS event_hour FROM silver
