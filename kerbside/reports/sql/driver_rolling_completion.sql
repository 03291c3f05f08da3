WITH days AS (
    SELECT driver_id, created_at_ts::DATE AS ride_date, count(*) AS total_rides
    FROM silver
    GROUP BY ALL
)
SELECT driver_id, ride_date, total_rides, count(*) AS rides_7d,
    count(*) FILTER (status = 'completed') AS completed_7d,
    completed_7d / rides_7d AS completion_rate_7d, sum(price) AS revenue_7d
FROM days JOIN silver USING (driver_id)
WHERE created_at_ts::DATE BETWEEN ride_date - 6 AND ride_date
GROUP BY driver_id, ride_date, total_rides
