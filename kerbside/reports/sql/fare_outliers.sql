WITH priced AS (
    SELECT ride_id, driver_id, start_time_ts, distance_km, price,
        quantile_disc(price, 0.5) OVER (PARTITION BY floor(least(distance_km, 15))) AS median_price
    FROM trips
    WHERE isfinite(price) AND price > 0 AND isfinite(distance_km) AND distance_km > 0
)
SELECT *, CASE WHEN price > median_price THEN 'over' ELSE 'under' END AS direction
FROM priced
WHERE price > 2 * median_price OR price < median_price / 2
