SELECT unnest(range(1, 15))::INT AS position,
    unnest([
        'ride_id', 'passenger_id', 'driver_id', 'status', 'distance_km', 'price', 'start_time',
        'end_time', 'created_at', 'start_time_ts', 'end_time_ts', 'created_at_ts',
        'ride_duration_minutes', 'price_bucket']) AS column_name,
    unnest([
        'string', 'string', 'string', 'string', 'double', 'double', 'string', 'string', 'string',
        'timestamp', 'timestamp', 'timestamp', 'double', 'string']) AS data_type,
    true AS nullable, count(*) AS row_count
FROM silver
