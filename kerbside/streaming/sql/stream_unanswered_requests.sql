WITH requests AS (
    SELECT ride_id, min(created_at_ts) AS requested_at,
        requested_at + INTERVAL 10 MINUTE AS deadline
    FROM decoded
    WHERE status = 'requested' AND ride_id IS NOT NULL
    GROUP BY ride_id
)
SELECT * FROM requests r
WHERE deadline < (SELECT max(message_ts) FROM decoded)
    AND NOT EXISTS (
        FROM decoded a
        WHERE a.ride_id = r.ride_id AND a.created_at_ts <= deadline
            AND a.status IN ('accepted', 'completed', 'cancelled'))
