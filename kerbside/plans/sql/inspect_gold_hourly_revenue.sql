SELECT row_number() OVER (ORDER BY event_hour NULLS FIRST)::INT AS position, *
FROM (
    SELECT date_trunc('hour', created_at_ts) AS event_hour,
        count(*) AS total_rides, sum(price) AS total_revenue, avg(price) AS avg_price,
        sum((status = 'completed')::INT)::BIGINT AS completed_rides,
        sum((status = 'requested')::INT)::BIGINT AS requested_rides
    FROM silver
    GROUP BY ALL)
ORDER BY position
LIMIT 40
