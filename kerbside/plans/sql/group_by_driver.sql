SELECT driver_id, count(*) AS total_rides FROM silver GROUP BY ALL
