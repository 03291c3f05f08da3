WITH measured AS (
    SELECT date_trunc('week', start_time_ts)::DATE AS week, measure, x
    FROM trips, LATERAL (VALUES ('price', price), ('distance_km', distance_km),
        ('ride_duration_minutes', ride_duration_minutes)) AS measures(measure, x)
    WHERE isfinite(x)
), shares AS (
    SELECT week_start, measure, own,
        sum(own) OVER up_to / nullif(sum(own) OVER whole, 0) AS own_share,
        sum(1 - own) OVER up_to / nullif(sum(1 - own) OVER whole, 0) AS previous_share
    FROM (
        SELECT week AS week_start, measure, x, 1 AS own FROM measured
        UNION ALL SELECT week + 7, measure, x, 0 FROM measured)
    WINDOW whole AS (PARTITION BY week_start, measure), up_to AS (whole ORDER BY x)
)
SELECT week_start, measure, sum(own)::BIGINT AS value_count, sum(1 - own)::BIGINT AS previous_count,
    max(abs(own_share - previous_share)) AS drift,
    drift > 1.63 * sqrt(1 / value_count + 1 / previous_count) AS drifted
FROM shares
GROUP BY week_start, measure
HAVING value_count > 0
