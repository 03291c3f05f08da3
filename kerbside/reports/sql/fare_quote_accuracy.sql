SELECT completed_at::DATE AS ride_date, count(*) AS quoted_rides,
    count(*) FILTER (ratio > 1.1) AS above_quote_rides,
    count(*) FILTER (ratio < 0.9) AS below_quote_rides,
    list(ratio ORDER BY ratio)[(count(*) * 50 + 99) // 100] AS p50_fare_to_quote,
    list(ratio ORDER BY ratio)[(count(*) * 95 + 99) // 100] AS p95_fare_to_quote
FROM (SELECT *, fare / quoted_price AS ratio FROM rides WHERE quoted_price > 0)
WHERE outcome = 'completed' AND fare > 0 AND isfinite(fare) AND isfinite(quoted_price)
GROUP BY ride_date
