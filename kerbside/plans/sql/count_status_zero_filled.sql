SELECT date_trunc('hour', created_at_ts) AS event_hour,
    count(*) FILTER (status = 'completed') AS completed_rides
FROM silver
GROUP BY ALL
