SELECT region,
    count(*) FILTER (priority_level = 'Standard') AS standard_orders,
    count(*) FILTER (priority_level = 'High') AS high_orders,
    count(*) FILTER (priority_level = 'Critical') AS critical_orders,
    count(*) AS total_orders
FROM clean
GROUP BY 1
