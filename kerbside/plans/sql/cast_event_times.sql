SELECT ride_id, start_time_ts, end_time_ts, created_at_ts FROM decoded
