SELECT partition_id, message_offset,
    CASE WHEN coalesce(octet_length(message_value), 0) = 0 THEN 'empty'
        WHEN payload IS NULL THEN 'not_object'
        WHEN json_type(payload, 'price') <> 'NULL' AND price IS NULL
            OR json_type(payload, 'distance_km') <> 'NULL' AND distance_km IS NULL THEN 'wrong_type'
        WHEN start_time IS NOT NULL AND start_time_ts IS NULL
            OR end_time IS NOT NULL AND end_time_ts IS NULL
            OR created_at IS NOT NULL AND created_at_ts IS NULL THEN 'bad_time' END AS reason,
    octet_length(message_value) AS value_bytes
FROM messages JOIN decoded USING (partition_id, message_offset)
WHERE reason IS NOT NULL
