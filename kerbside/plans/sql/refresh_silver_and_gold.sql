SELECT unnest(['rides_clean', 'hourly_revenue', 'driver_stats', 'ride_status_daily']) AS table_name,
    unnest([
        count(*),
        count(DISTINCT row(date_trunc('hour', created_at_ts))),
        count(DISTINCT row(driver_id)),
        count(DISTINCT row(created_at_ts::DATE, status))]) AS row_count,
    count(*) AS total_rides
FROM silver
