SELECT (row_number() OVER ())::INT AS position, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' ELSE 'timestamp' END
        AS data_type,
    true AS nullable, (SELECT count(*) FROM bronze) AS row_count
FROM (DESCRIBE bronze_rides)
