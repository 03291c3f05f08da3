SELECT ['bucket_status', 'bucket', 'status', 'total'][grouping(price_bucket, status) + 1] AS level,
    price_bucket, status, count(*) AS total_rides, sum(price) AS total_revenue,
    avg(distance_km) AS avg_distance_km, count(*) / (SELECT count(*) FROM silver) AS share_of_rides
FROM silver
GROUP BY CUBE (price_bucket, status)
HAVING count(*) > 0
