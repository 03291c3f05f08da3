SELECT ride_id, ride_duration_minutes FROM enriched
