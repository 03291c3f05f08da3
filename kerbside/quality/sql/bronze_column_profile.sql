WITH cells AS (
    -- Adding 0 turns -0.0 into 0.0, which as text would differ.
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (price + 0 AS price, distance_km + 0 AS distance_km) FROM bronze))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), histogram AS (
    SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows,
    (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM (DESCRIBE bronze_rides) LEFT JOIN histogram USING (column_name)
GROUP BY column_name
