WITH accounts AS (
    SELECT lower(trim(driver_id, ' ')) AS account, min(driver_id) AS registered_id
    FROM driver_pool
    GROUP BY account
    HAVING count(*) = 1
), judged AS (
    SELECT coalesce(registered_id, driver_id) AS payee, completed_at,
        CASE WHEN fare > 0 AND fare <= 400 AND registered_id IS NOT NULL AND completed_at IS NOT NULL
            THEN round(fare * 100) END AS cents
    FROM rides LEFT JOIN accounts ON account = driver_id
    WHERE outcome = 'completed'
)
SELECT payee AS driver_id, date_trunc('week', completed_at)::DATE AS week_start,
    count(cents) AS paid_rides, count(*) - count(cents) AS held_rides,
    coalesce(sum(cents), 0)::BIGINT AS fare_cents,
    fare_cents * 20 // 100 AS commission_cents,
    fare_cents - commission_cents AS payout_cents
FROM judged
GROUP BY payee, week_start
