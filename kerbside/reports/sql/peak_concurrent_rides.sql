WITH starts AS (
    SELECT start_time_ts AS instant, count(*) AS started FROM trips GROUP BY ALL
), levels AS (
    SELECT instant, started, count(*) AS under_way
    FROM starts JOIN trips ON start_time_ts <= instant AND instant < end_time_ts
    GROUP BY ALL
)
SELECT date_trunc('hour', instant) AS start_hour, sum(started)::BIGINT AS trips_started,
    max(under_way) AS peak_trips, first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
GROUP BY ALL
