SELECT DISTINCT ride_id, r.created_at_ts AS requested_at, a.created_at_ts AS accepted_at,
    a.driver_id, (epoch_us(a.created_at_ts) - epoch_us(r.created_at_ts)) / 1e6 AS wait_seconds
FROM decoded r JOIN decoded a USING (ride_id)
WHERE r.status = 'requested' AND a.status = 'accepted' AND wait_seconds BETWEEN 0 AND 600
