SELECT event_hour, count(created_at_ts) AS actual_rides
FROM range(TIMESTAMP '2025-02-24', TIMESTAMP '2025-03-31', INTERVAL 1 HOUR) AS hours(event_hour)
LEFT JOIN silver ON date_trunc('hour', created_at_ts) = event_hour
GROUP BY event_hour
