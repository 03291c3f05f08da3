SELECT CASE WHEN grouping(event_hour) = 0 THEN 'hourly_revenue'
        WHEN grouping(driver_id) = 0 THEN 'driver_stats'
        ELSE 'ride_status_daily' END AS table_name,
    event_hour, driver_id, ride_date, status, count(*) AS total_rides,
    count(*) FILTER (archived) AS archived_rides, avg(price) AS avg_price
FROM (
    SELECT *, date_trunc('hour', created_at_ts) AS event_hour, created_at_ts::DATE AS ride_date
    FROM (
        SELECT *, created_at_ts < TIMESTAMP '2025-03-10' AS archived FROM silver
        UNION ALL BY NAME SELECT * FROM clean_backfill))
GROUP BY GROUPING SETS ((event_hour), (driver_id), (ride_date, status))
