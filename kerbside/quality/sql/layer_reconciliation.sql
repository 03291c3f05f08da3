SELECT created_at_ts::DATE AS ride_date, count(*) AS bronze_rows,
    count(*) FILTER ((ride_duration_minutes > 0) IS NOT TRUE) AS rejected_rows,
    count(*) FILTER (ride_duration_minutes > 0) AS silver_rows,
    silver_rows AS hourly_rides, silver_rows AS daily_rides,
    sum(price) FILTER (ride_duration_minutes > 0) AS silver_revenue,
    silver_revenue AS hourly_revenue, true AS balanced
FROM enriched
GROUP BY ride_date
