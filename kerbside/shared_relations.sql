-- Relations that the statements in the sql/ folders build on. All timestamps are zone-less UTC.
WITH bronze AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(start_time_ts)) AS start_time_ts,
        make_timestamp(epoch_us(end_time_ts)) AS end_time_ts,
        make_timestamp(epoch_us(created_at_ts)) AS created_at_ts)
    FROM bronze_rides
), message_texts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(message_ts)) AS message_ts),
        regexp_extract(try(decode(message_value)), '(?s)^\s*\{.*\}') AS braced
    FROM ride_messages
), messages AS (
    SELECT *, CASE WHEN json_valid(braced) THEN braced END AS payload FROM message_texts
), message_fields AS (
    SELECT partition_id, message_offset, message_ts,
        payload ->> 'ride_id' AS ride_id,
        payload ->> 'passenger_id' AS passenger_id,
        payload ->> 'driver_id' AS driver_id,
        payload ->> 'status' AS status,
        CASE WHEN json_type(payload, 'distance_km') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> 'distance_km' AS DOUBLE) END AS distance_km,
        CASE WHEN json_type(payload, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> 'price' AS DOUBLE) END AS price,
        payload ->> 'start_time' AS start_time,
        payload ->> 'end_time' AS end_time,
        payload ->> 'created_at' AS created_at
    FROM messages
), time_texts AS (
    SELECT unnest([start_time, end_time, created_at]) AS text FROM message_fields
    UNION SELECT unnest([start_time, end_time, created_at]) FROM ride_backfill
    UNION SELECT unnest([start_time, end_time, created_at]) FROM bronze_rides
), time_parts AS (
    SELECT text, unnest(regexp_extract(text,
        '^\s*(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?'
            || '(Z|[+-]\d\d(?::?\d\d)?)?)?\s*$',
        ['date_part', 'minute_part', 'second_part', 'zone_part']))
    FROM time_texts
), instants AS (
    SELECT text, zone_part <> '' AS has_zone, make_timestamp(epoch_us(try_cast(
        date_part || ' ' || coalesce(nullif(minute_part, ''), '00:00')
            || coalesce(nullif(left(second_part, 10), ''), ':00')
            || coalesce(nullif(zone_part, ''), 'Z') AS TIMESTAMPTZ))) AS instant
    FROM time_parts
    WHERE date_part <> ''
), decoded AS (
    SELECT f.*, s.instant AS start_time_ts, e.instant AS end_time_ts, c.instant AS created_at_ts
    FROM message_fields f
    LEFT JOIN instants s ON s.text = f.start_time
    LEFT JOIN instants e ON e.text = f.end_time
    LEFT JOIN instants c ON c.text = f.created_at
), backfill AS (
    SELECT f.*, s.instant AS start_time_ts, e.instant AS end_time_ts, c.instant AS created_at_ts
    FROM ride_backfill f
    LEFT JOIN instants s ON s.text = f.start_time
    LEFT JOIN instants e ON e.text = f.end_time
    LEFT JOIN instants c ON c.text = f.created_at
), enriched AS (
    SELECT *,
        (floor(epoch(end_time_ts)) - floor(epoch(start_time_ts))) / 60 AS ride_duration_minutes,
        CASE WHEN price > 30 OR isnan(price) THEN 'high' ELSE 'normal' END AS price_bucket
    FROM bronze
), silver AS (
    SELECT * FROM enriched WHERE ride_duration_minutes > 0
), trips AS (
    SELECT DISTINCT * FROM silver WHERE status = 'completed'
), ride_events AS (
    SELECT *, list_position(['requested', 'accepted', 'cancelled', 'completed'], status) AS stage
    FROM bronze
    WHERE ride_id IS NOT NULL AND created_at_ts IS NOT NULL AND stage IS NOT NULL
), ride_reports AS (
    SELECT * REPLACE (
        nullif(lower(trim(passenger_id, ' ')), '') AS passenger_id,
        nullif(lower(trim(driver_id, ' ')), '') AS driver_id,
        CASE WHEN year(created_at_ts) BETWEEN 2000 AND 2049 THEN created_at_ts END AS created_at_ts),
        list_position(['requested', 'accepted', 'cancelled', 'completed'], status) AS stage
    FROM bronze
    WHERE ride_id IS NOT NULL
), rides AS (
    SELECT ride_id,
        first(passenger_id ORDER BY created_at_ts DESC, stage DESC, passenger_id DESC)
            FILTER (passenger_id IS NOT NULL) AS passenger_id,
        first(driver_id ORDER BY created_at_ts DESC, stage DESC, driver_id DESC)
            FILTER (driver_id IS NOT NULL) AS driver_id,
        min(created_at_ts) FILTER (status = 'requested') AS requested_at,
        min(created_at_ts) FILTER (status = 'accepted') AS accepted_at,
        min(created_at_ts) FILTER (status = 'cancelled') AS cancelled_at,
        min(created_at_ts) FILTER (status = 'completed') AS completed_at,
        coalesce(first(status ORDER BY created_at_ts DESC, stage DESC) FILTER (stage > 2), 'open')
            AS outcome,
        first(price ORDER BY created_at_ts, price)
            FILTER (status = 'requested' AND price IS NOT NULL) AS quoted_price,
        first(price ORDER BY created_at_ts DESC, price DESC)
            FILTER (status = 'completed' AND price IS NOT NULL) AS fare,
        first(distance_km ORDER BY created_at_ts DESC, distance_km DESC)
            FILTER (status = 'completed' AND distance_km IS NOT NULL) AS distance_km
    FROM ride_reports
    GROUP BY ride_id
), clean_messages AS (
    SELECT *,
        (floor(epoch(end_time_ts)) - floor(epoch(start_time_ts))) / 60 AS ride_duration_minutes
    FROM decoded
    WHERE ride_duration_minutes > 0
), clean_backfill AS (
    SELECT *,
        (floor(epoch(end_time_ts)) - floor(epoch(start_time_ts))) / 60 AS ride_duration_minutes
    FROM backfill
    WHERE ride_duration_minutes > 0
)
