SELECT partition_id, message_offset, ride_id, driver_id, status, price, created_at_ts
FROM decoded m
WHERE NOT EXISTS (
    FROM offset_commits c WHERE c.partition_id = m.partition_id AND last_offset >= message_offset)
