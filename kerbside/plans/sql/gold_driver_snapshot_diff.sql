WITH events AS (
    SELECT *, (status IS NOT DISTINCT FROM 'completed')::INT AS completed
    FROM (SELECT *, true AS was_there FROM silver UNION ALL BY NAME FROM clean_backfill)
)
SELECT driver_id, CASE WHEN count(was_there) = 0 THEN 'added' ELSE 'changed' END AS change_type,
    nullif(count(was_there), 0) AS rides_before, count(*) AS rides_after,
    sum(price) FILTER (was_there) AS revenue_before, sum(price) AS revenue_after,
    avg(completed) FILTER (was_there) AS completion_rate_before,
    avg(completed) AS completion_rate_after
FROM events
GROUP BY driver_id
HAVING count(*) <> count(was_there)
