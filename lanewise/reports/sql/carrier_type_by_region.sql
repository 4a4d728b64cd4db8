SELECT ['type_region', 'type', 'region', 'all'][grouping(carrier_type, region) + 1] AS grain, carrier_type, region,
    count(*) AS total_orders, count(*) FILTER (is_late = 1) AS late_orders, 100 * avg(is_late) AS late_rate_pct
FROM deliveries JOIN dim_carrier USING (carrier_id)
GROUP BY CUBE (carrier_type, region)
HAVING total_orders > 0
