SELECT 'order_status' AS column_name, order_status AS value, count(*) AS order_count FROM clean GROUP BY 2
UNION ALL
SELECT 'priority_level', priority_level, count(*) FROM clean GROUP BY 2
