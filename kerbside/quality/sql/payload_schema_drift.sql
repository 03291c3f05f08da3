WITH fields AS (
    SELECT message_ts, field.key AS field_name, last(field.type ORDER BY field.id) AS kind
    FROM messages, json_each(payload) field
    GROUP BY partition_id, message_offset, message_ts, field.key
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(message_ts) AS first_seen, max(message_ts) AS last_seen,
    field_name IN ('ride_id', 'passenger_id', 'driver_id', 'status', 'distance_km', 'price',
        'start_time', 'end_time', 'created_at') AS declared
FROM fields
GROUP BY ALL
