WITH weeks AS (
    SELECT passenger_id, date_trunc('week', start_time_ts)::DATE AS trip_week,
        min(trip_week) OVER (PARTITION BY passenger_id) AS cohort_week
    FROM trips
    WHERE passenger_id IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT passenger_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((trip_week - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT passenger_id) AS active_passengers, cohort_size,
    active_passengers / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
