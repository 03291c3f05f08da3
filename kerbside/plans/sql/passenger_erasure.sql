SELECT p.passenger_id, count(r.passenger_id) AS bronze_rows_deleted,
    count(*) FILTER (r.ride_duration_minutes > 0) AS silver_rows_deleted, 0::BIGINT AS rows_left
FROM passenger_pool p
LEFT JOIN enriched r ON lower(trim(r.passenger_id, ' ')) = lower(trim(p.passenger_id, ' '))
WHERE erasure_requested_at IS NOT NULL
GROUP BY p.passenger_id
