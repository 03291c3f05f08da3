WITH hourly AS (
    SELECT date_trunc('hour', created_at_ts) AS event_hour,
        count(*) AS total_rides, sum(price) AS total_revenue
    FROM silver
    WHERE created_at_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(total_rides) OVER last_day)::BIGINT AS rides_24h,
    sum(total_revenue) OVER last_day AS revenue_24h,
    sum(total_revenue) OVER (PARTITION BY event_hour::DATE ORDER BY event_hour)
        AS revenue_day_to_date,
    (SELECT total_revenue FROM hourly w WHERE w.event_hour = h.event_hour - INTERVAL 168 HOUR)
        AS revenue_week_ago
FROM hourly h
WINDOW last_day AS (ORDER BY event_hour RANGE INTERVAL 23 HOUR PRECEDING)
