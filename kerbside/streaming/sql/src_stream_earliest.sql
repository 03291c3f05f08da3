SELECT partition_id, count(*) AS messages,
    min(message_offset) AS first_offset, max(message_offset) AS last_offset
FROM ride_messages
GROUP BY ALL
