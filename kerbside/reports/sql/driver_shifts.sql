WITH reached AS (
    SELECT *, max(end_time_ts) OVER (
        PARTITION BY driver_id ORDER BY start_time_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM trips
    WHERE driver_id IS NOT NULL
), numbered AS (
    SELECT *,
        greatest(epoch_us(end_time_ts) - epoch_us(greatest(start_time_ts, latest_end)), 0) AS busy,
        count(*) FILTER (start_time_ts > latest_end + INTERVAL 60 MINUTE)
            OVER (PARTITION BY driver_id ORDER BY start_time_ts) AS shift
    FROM reached
)
SELECT driver_id, min(start_time_ts) AS shift_start, max(end_time_ts) AS shift_end,
    count(*) AS trips, sum(price) AS revenue, sum(busy) / 6e7 AS busy_minutes,
    sum(busy) / (epoch_us(shift_end) - epoch_us(shift_start)) AS utilisation
FROM numbered
GROUP BY driver_id, shift
