SELECT ride_id, created_at_ts::DATE AS ride_date FROM silver
