WITH timed AS (
    SELECT *, count(*) OVER (PARTITION BY created_at_ts::DATE) AS day_rows
    FROM bronze
    WHERE year(created_at_ts) BETWEEN 2000 AND 2049
), busy_days AS (
    SELECT DISTINCT created_at_ts::DATE AS day
    FROM timed
    WHERE day_rows * 10 >= (SELECT median(day_rows) FROM timed)
), hourly AS (
    SELECT hour, hour::DATE IN (FROM busy_days) AS busy, count(created_at_ts) AS seen,
        count(status) AS statuses, count(price) AS prices
    FROM (SELECT unnest(range(min(day), max(day) + 1, INTERVAL 1 HOUR)) AS hour FROM busy_days)
    LEFT JOIN timed ON date_trunc('hour', created_at_ts) = hour
    GROUP BY hour
), judged AS (
    SELECT *, CASE WHEN count(*) FILTER (busy) OVER weekly >= 3
        THEN median(seen) FILTER (busy) OVER weekly
        ELSE median(seen) FILTER (busy) OVER (PARTITION BY hour(hour)) END AS usual
    FROM hourly
    WINDOW weekly AS (PARTITION BY dayofweek(hour), hour(hour))
), broken AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY incident ORDER BY hour)) AS run
    FROM judged, LATERAL (VALUES
        ('silent', seen * 10 <= usual, seen, usual),
        ('no_status', statuses * 2 < seen, seen - statuses, seen * 0.05),
        ('no_price', prices * 2 < seen, seen - prices, seen * 0.05)
    ) AS checks(incident, found, observed, expected)
    WHERE found AND hour >= (SELECT min(hour) FROM judged WHERE seen * 10 > usual)
)
SELECT incident, min(hour) FILTER (expected > 0) AS started_at,
    max(hour) FILTER (expected > 0) + INTERVAL 1 HOUR AS ended_at,
    sum(seen)::BIGINT AS rows_seen, sum(usual) AS usual_rows
FROM broken
GROUP BY incident, run
HAVING sum(expected) - sum(observed) + CASE WHEN sum(observed) = 0 THEN 0
    ELSE sum(observed) * ln(sum(observed) / sum(expected)) END > -ln(1e-5) * if(incident <> 'silent', 1, (
        SELECT greatest(quantile_cont((seen - usual) ** 2 / greatest(usual, 1), 0.9) / 2.706, 1)
        FROM judged
        WHERE seen * 10 > usual))
