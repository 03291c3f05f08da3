SELECT count(*) AS total_rides FROM silver
