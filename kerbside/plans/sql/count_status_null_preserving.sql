SELECT date_trunc('hour', created_at_ts) AS event_hour,
    sum((status = 'completed')::INT)::BIGINT AS completed_rides,
    sum((status = 'requested')::INT)::BIGINT AS requested_rides
FROM silver
GROUP BY ALL
