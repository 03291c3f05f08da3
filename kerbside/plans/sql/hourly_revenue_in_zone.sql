WITH local_instants AS (
    -- DuckDB takes the later of two instants with the same wall-clock time; the earlier is wanted.
    SELECT text, timezone('America/New_York', instant) AS later,
        CASE WHEN has_zone THEN timezone('UTC', instant)
            WHEN timezone('America/New_York', later - INTERVAL 1 HOUR) = instant
                THEN later - INTERVAL 1 HOUR
            ELSE later END AS moment
    FROM instants
), rides AS (
    SELECT price, date_trunc('hour', timezone('UTC', c.moment)) AS event_hour,
        (floor(epoch(e.moment)) - floor(epoch(s.moment))) / 60 AS minutes
    FROM bronze
    JOIN local_instants s ON s.text = start_time
    JOIN local_instants e ON e.text = end_time
    LEFT JOIN local_instants c ON c.text = created_at
)
SELECT event_hour,
    strftime(timezone('America/New_York', timezone('UTC', event_hour)), '%Y-%m-%d %H:%M')
        AS local_hour,
    count(*) AS total_rides, sum(price) AS total_revenue, avg(minutes) AS avg_ride_duration_minutes
FROM rides
WHERE minutes > 0
GROUP BY event_hour
