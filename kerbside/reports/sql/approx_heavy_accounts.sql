WITH accounts AS (
    SELECT 'driver' AS role, driver_id AS account_id FROM bronze
    UNION ALL SELECT 'passenger', passenger_id FROM bronze
)
SELECT role, account_id, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY role))::BIGINT AS role_rows
FROM accounts
WHERE account_id IS NOT NULL
GROUP BY role, account_id
QUALIFY estimated_rows * 100 >= role_rows
