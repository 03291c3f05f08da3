SELECT ride_id, (status = 'completed')::INT AS is_completed,
    (status = 'requested')::INT AS is_requested
FROM silver
