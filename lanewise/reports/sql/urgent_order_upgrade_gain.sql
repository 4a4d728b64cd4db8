WITH urgent AS (FROM deliveries JOIN dim_carrier USING (carrier_id) WHERE priority_level <> 'Standard'),
better AS (
    SELECT priority_level, region, avg(is_late) AS rate, sum(shipping_cost) / sum(order_value) AS cost_ratio
    FROM urgent WHERE service_level = 'Standard' GROUP BY ALL HAVING sum(order_value) > 0
)
SELECT o.priority_level, count(*) AS upgraded_orders, count(*) FILTER (is_late = 1) AS late_orders,
    sum(is_late - rate) AS delays_avoided, sum(order_value * cost_ratio - shipping_cost) AS extra_shipping_cost
FROM urgent o JOIN better b ON b.priority_level = o.priority_level AND b.region IS NOT DISTINCT FROM o.region
WHERE service_level = 'Economy'
GROUP BY 1
