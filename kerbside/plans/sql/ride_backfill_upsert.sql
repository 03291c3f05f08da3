WITH events AS (
    SELECT *, false AS restated FROM bronze UNION ALL SELECT *, true FROM backfill
)
SELECT ride_id, driver_id, status, price, created_at_ts,
    CASE WHEN bool_and(restated) OVER (PARTITION BY ride_id) THEN 'inserted'
        WHEN restated THEN 'updated'
        ELSE 'kept' END AS outcome
FROM events
WHERE ride_id IS NOT NULL AND created_at_ts IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY ride_id
    ORDER BY created_at_ts DESC, restated,
        list_position(['requested', 'accepted', 'cancelled', 'completed'], status) DESC,
        status DESC, price DESC, driver_id DESC)
