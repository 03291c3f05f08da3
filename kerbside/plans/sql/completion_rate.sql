SELECT driver_id, count(*) FILTER (status = 'completed') AS completed_rides,
    count(*) AS total_rides, completed_rides / total_rides AS completion_rate
FROM silver
GROUP BY driver_id
