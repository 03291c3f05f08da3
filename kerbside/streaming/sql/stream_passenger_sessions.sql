WITH gaps AS (
    SELECT *, created_at_ts - lag(created_at_ts) OVER timeline > INTERVAL 30 MINUTE AS opens
    FROM decoded
    WHERE passenger_id IS NOT NULL AND created_at_ts IS NOT NULL
    WINDOW timeline AS (PARTITION BY passenger_id ORDER BY created_at_ts)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY passenger_id ORDER BY created_at_ts) AS n
    FROM gaps
)
SELECT passenger_id, min(created_at_ts) AS session_start, max(created_at_ts) AS session_end,
    count(*) AS messages, count(*) FILTER (status = 'requested') AS requested_messages,
    count(*) FILTER (status = 'completed') > 0 AS has_completed
FROM numbered
GROUP BY passenger_id, n
