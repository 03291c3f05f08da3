WITH on_time AS (
    SELECT price, time_bucket(INTERVAL 5 MINUTE, created_at_ts) - to_minutes(unnest([0, 5, 10]))
        AS window_start
    FROM decoded
    WHERE status = 'requested'
        AND created_at_ts BETWEEN message_ts - INTERVAL 10 MINUTE
            AND message_ts + INTERVAL 10 MINUTE
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS requests, avg(price) AS avg_price
FROM on_time
GROUP BY window_start
