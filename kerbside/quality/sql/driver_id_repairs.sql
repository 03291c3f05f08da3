SELECT driver_id, owners[1] AS registered_id, count(*) AS total_rides, sum(price) AS total_revenue
FROM silver
JOIN (
    SELECT lower(trim(driver_id, ' ')) AS id, list(driver_id) AS owners FROM driver_pool GROUP BY id
) ON id = lower(trim(driver_id, ' '))
WHERE len(owners) = 1 AND driver_id <> owners[1]
GROUP BY ALL
