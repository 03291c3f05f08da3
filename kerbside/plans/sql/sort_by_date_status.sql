SELECT row_number() OVER (ORDER BY ride_date NULLS FIRST, status NULLS FIRST) AS position, *
FROM (SELECT DISTINCT created_at_ts::DATE AS ride_date, status FROM silver)
ORDER BY position
