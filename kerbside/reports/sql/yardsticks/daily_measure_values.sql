SELECT created_at_ts::DATE AS ride_date, measure, list(value) AS all_values
FROM silver UNPIVOT (value FOR measure IN (price, distance_km, ride_duration_minutes))
WHERE isfinite(value)
GROUP BY ALL
