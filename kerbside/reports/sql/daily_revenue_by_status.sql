SELECT created_at_ts::DATE AS ride_date, coalesce(sum(price * copies), 0) AS reported_revenue,
    coalesce(sum(price * copies) FILTER (status = 'requested'), 0) AS requested_revenue,
    coalesce(sum(price * copies) FILTER (status = 'accepted'), 0) AS accepted_revenue,
    coalesce(sum(price * copies) FILTER (status = 'completed'), 0) AS completed_revenue,
    coalesce(sum(price * copies) FILTER (status = 'cancelled'), 0) AS cancelled_revenue,
    coalesce(sum(price * copies) FILTER (
        (status IN ('requested', 'accepted', 'completed', 'cancelled')) IS NOT TRUE), 0)
        AS other_revenue,
    coalesce(sum(price) FILTER (status = 'completed'), 0) AS earned_revenue
FROM (SELECT *, count(*) AS copies FROM silver GROUP BY ALL)
GROUP BY ride_date
