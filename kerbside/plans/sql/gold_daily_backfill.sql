SELECT ride_date, status, count(*) AS total_rides,
    avg(price) AS avg_price, avg(distance_km) AS avg_distance_km,
    avg(ride_duration_minutes) AS avg_ride_duration_minutes,
    bool_or(bool_or(is_late)) OVER (PARTITION BY ride_date) AS rewritten
FROM (
    SELECT *, created_at_ts::DATE AS ride_date, false AS is_late FROM silver
    UNION ALL BY NAME
    SELECT *, created_at_ts::DATE AS ride_date, true AS is_late FROM clean_backfill)
GROUP BY ride_date, status
