SELECT date_trunc('hour', created_at_ts) AS event_hour,
    count(*) AS total_rides, sum(price) AS total_revenue, avg(price) AS avg_price,
    sum((status = 'completed')::INT)::BIGINT AS completed_rides,
    sum((status = 'requested')::INT)::BIGINT AS requested_rides,
    count(message_offset) AS new_rides
FROM (FROM silver UNION ALL BY NAME FROM clean_messages)
GROUP BY ALL
