WITH days AS (
    SELECT created_at_ts::DATE AS ride_date, driver_id, count(*) AS n,
        round(sum(price), 2) AS revenue
    FROM trips
    WHERE driver_id IS NOT NULL AND created_at_ts IS NOT NULL AND isfinite(price)
    GROUP BY ALL
)
SELECT ride_date,
    row_number() OVER (PARTITION BY ride_date ORDER BY revenue DESC, driver_id)::INT AS position,
    driver_id, n AS trips, revenue
FROM days
QUALIFY position <= 10
