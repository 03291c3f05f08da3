SELECT status, sum(price) AS total_revenue FROM silver GROUP BY ALL
