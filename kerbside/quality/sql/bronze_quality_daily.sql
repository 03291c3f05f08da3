SELECT created_at_ts::DATE AS ride_date, count(*) AS total_rows,
    count(*) FILTER ((ride_id <> '' AND passenger_id <> '' AND driver_id <> '') IS NOT TRUE)
        AS missing_id_rows,
    count(*) FILTER ((status IN ('requested', 'accepted', 'completed', 'cancelled')) IS NOT TRUE)
        AS unknown_status_rows,
    count(*) FILTER ((isfinite(price) AND price > 0) IS NOT TRUE) AS bad_price_rows,
    count(*) FILTER ((isfinite(distance_km) AND distance_km > 0) IS NOT TRUE) AS bad_distance_rows,
    count(*) FILTER ((ride_duration_minutes > 0) IS NOT TRUE) AS bad_duration_rows,
    count(*) - count(DISTINCT enriched) AS repeated_rows
FROM enriched
GROUP BY ride_date
