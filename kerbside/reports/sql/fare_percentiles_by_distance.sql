WITH bands AS (
    SELECT floor(least(distance_km, 15))::INT AS distance_band, count(*) AS n,
        list(price ORDER BY price) AS prices
    FROM trips
    WHERE isfinite(price) AND price > 0 AND isfinite(distance_km) AND distance_km > 0
    GROUP BY ALL
)
SELECT distance_band, n AS trips,
    prices[(25 * n + 99) // 100] AS p25_price, prices[(50 * n + 99) // 100] AS p50_price,
    prices[(75 * n + 99) // 100] AS p75_price, prices[(99 * n + 99) // 100] AS p99_price
FROM bands
