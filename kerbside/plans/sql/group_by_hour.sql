SELECT date_trunc('hour', created_at_ts) AS event_hour, count(*) AS total_rides
FROM silver
GROUP BY ALL
