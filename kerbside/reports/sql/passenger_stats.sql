SELECT passenger_id, count(*) AS trips, sum(price) AS total_spend,
    min(start_time_ts) AS first_trip_ts, max(start_time_ts) AS last_trip_ts,
    ((SELECT max(start_time_ts)::DATE FROM trips) - last_trip_ts::DATE)::INT AS days_since_last,
    count(DISTINCT driver_id) AS distinct_drivers,
    first(driver_id ORDER BY shared DESC, driver_id) AS top_driver_id
FROM (SELECT *, count(driver_id) OVER (PARTITION BY passenger_id, driver_id) AS shared FROM trips)
WHERE passenger_id IS NOT NULL
GROUP BY passenger_id
