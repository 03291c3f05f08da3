WITH quarantined AS (
    SELECT partition_id, message_offset,
        CASE WHEN coalesce(octet_length(message_value), 0) = 0 THEN 'empty'
            WHEN payload IS NULL THEN 'not_object'
            WHEN json_type(payload, 'price') <> 'NULL' AND price IS NULL
                OR json_type(payload, 'distance_km') <> 'NULL' AND distance_km IS NULL THEN 'wrong_type'
            WHEN start_time IS NOT NULL AND start_time_ts IS NULL
                OR end_time IS NOT NULL AND end_time_ts IS NULL
                OR created_at IS NOT NULL AND created_at_ts IS NULL THEN 'bad_time' END AS reason,
        payload, try(decode(message_value)::JSON) AS whole
    FROM messages JOIN decoded USING (partition_id, message_offset)
    WHERE reason IS NOT NULL
), unwrapped AS (
    SELECT *, coalesce(payload, CASE WHEN json_array_length(whole) = 1
        AND json_type(whole, '$[0]') = 'OBJECT' THEN (whole -> 0)::VARCHAR END) AS event
    FROM quarantined
), fields AS (
    SELECT partition_id, message_offset, reason, event, field,
        nullif(json_type(event -> field), 'NULL') AS kind, event ->> field AS sent,
        CASE WHEN field NOT IN ('price', 'distance_km') THEN NULL
            WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN sent
            WHEN field = 'price' AND json_type(event, '$.price.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN event ->> '$.price.amount'
            WHEN regexp_full_match(sent, '-?[0-9]+(\.[0-9]+)?' || if(field = 'price', '', '( km)?'))
                THEN replace(sent, ' km', '') END::DOUBLE AS number,
        CASE WHEN field IN ('price', 'distance_km') THEN NULL
            WHEN kind = 'UBIGINT' AND length(sent) = 13 THEN epoch_ms(sent::BIGINT)
            WHEN regexp_matches(sent, '^\s*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])|\s*$)')
                THEN make_timestamp(epoch_us(try_cast(sent AS TIMESTAMPTZ))) END AS instant
    FROM unwrapped, unnest(['price', 'distance_km', 'start_time', 'end_time', 'created_at']) AS f(field)
), judged AS (
    SELECT *, bool_and(event IS NOT NULL AND (kind IS NULL OR number IS NOT NULL OR instant IS NOT NULL))
        OVER (PARTITION BY partition_id, message_offset) AS replayed
    FROM fields
)
SELECT partition_id, message_offset, reason, replayed,
    max(event ->> 'ride_id') FILTER (replayed) AS ride_id,
    max(number) FILTER (replayed AND field = 'distance_km') AS distance_km,
    max(number) FILTER (replayed AND field = 'price') AS price,
    max(instant) FILTER (replayed AND field = 'start_time') AS start_time_ts,
    max(instant) FILTER (replayed AND field = 'end_time') AS end_time_ts,
    max(instant) FILTER (replayed AND field = 'created_at') AS created_at_ts
FROM judged
GROUP BY partition_id, message_offset, reason, replayed
