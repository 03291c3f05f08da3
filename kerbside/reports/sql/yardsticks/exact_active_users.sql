SELECT grain, period_start, count(*) AS total_rows, count(DISTINCT passenger_id) AS passengers,
    count(DISTINCT driver_id) AS drivers, count(DISTINCT ride_id) AS rides
FROM silver, LATERAL (VALUES
    ('day', created_at_ts::DATE),
    ('week', date_trunc('week', created_at_ts)::DATE),
    ('total', NULL)) AS periods(grain, period_start)
WHERE created_at_ts IS NOT NULL
GROUP BY ALL
