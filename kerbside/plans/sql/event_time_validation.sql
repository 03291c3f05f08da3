WITH times AS (
    SELECT 'start_time' AS field, start_time AS text, start_time_ts AS instant FROM backfill
    UNION ALL SELECT 'end_time', end_time, end_time_ts FROM backfill
    UNION ALL SELECT 'created_at', created_at, created_at_ts FROM backfill
)
SELECT field_name, count(field) - count(text) AS null_rows, count(instant) AS valid_rows,
    count(text) - count(instant) AS malformed_rows,
    min(instant) AS earliest, max(instant) AS latest,
    max(count(text) - count(instant)) OVER () = 0 AS load_allowed
FROM (VALUES ('start_time'), ('end_time'), ('created_at')) fields(field_name)
LEFT JOIN times ON field = field_name
GROUP BY field_name
