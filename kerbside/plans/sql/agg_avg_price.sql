SELECT status, avg(price) AS avg_price FROM silver GROUP BY ALL
