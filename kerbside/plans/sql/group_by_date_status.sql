SELECT created_at_ts::DATE AS ride_date, status, count(*) AS total_rides FROM silver GROUP BY ALL
