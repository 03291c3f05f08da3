SELECT created_at_ts::DATE AS ride_date, lower(trim(city, ' ')) AS city, count(*) AS total_rides,
    sum(price) AS total_revenue, count(DISTINCT driver_id) AS active_drivers,
    count(*) FILTER (status = 'completed') / count(*) AS completion_rate
FROM silver LEFT JOIN driver_pool USING (driver_id)
GROUP BY 1, 2
