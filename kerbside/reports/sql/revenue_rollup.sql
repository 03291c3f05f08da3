SELECT grain, date_trunc(nullif(grain, 'total'), created_at_ts) AS period_start,
    count(*) AS total_rides, sum(price) AS total_revenue, avg(price) AS avg_price,
    count(*) FILTER (status = 'completed') AS completed_rides
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month', 'total']) AS grain FROM silver)
GROUP BY ALL
