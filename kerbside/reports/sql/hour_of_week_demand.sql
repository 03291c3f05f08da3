WITH whole_week AS (
    SELECT (n // 24 + 1)::INT AS weekday, (n % 24)::INT AS hour_of_day FROM range(168) hours(n)
), dates AS (
    SELECT isodow(start_time_ts) AS weekday, count(DISTINCT start_time_ts::DATE) AS n
    FROM trips
    GROUP BY ALL
)
SELECT w.weekday, hour_of_day, count(start_time_ts) AS trips,
    count(start_time_ts) / max(n) AS trips_per_day,
    avg(price) AS avg_price, avg(ride_duration_minutes) AS avg_ride_duration_minutes
FROM whole_week w
LEFT JOIN dates USING (weekday)
LEFT JOIN trips ON isodow(start_time_ts) = w.weekday AND hour(start_time_ts) = hour_of_day
GROUP BY ALL
