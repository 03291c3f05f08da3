WITH earners AS (
    SELECT driver_id, round(sum(price), 2) AS revenue
    FROM trips
    WHERE driver_id IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS position,
    ceil(10 * row_number() OVER ranking / count(*) OVER ())::INT AS decile,
    sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM earners
WINDOW ranking AS (ORDER BY revenue DESC, driver_id)
