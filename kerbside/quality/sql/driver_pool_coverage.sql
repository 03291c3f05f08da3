SELECT driver_id,
    CASE WHEN count(p.driver_id) = 0 THEN 'unregistered'
        WHEN count(s.driver_id) = 0 THEN 'idle'
        ELSE 'active' END AS coverage,
    max(joined_on) AS joined_on, count(s.driver_id) AS total_rides,
    max(created_at_ts) AS last_event_ts
FROM silver s FULL JOIN driver_pool p USING (driver_id)
WHERE driver_id IS NOT NULL
GROUP BY 1
