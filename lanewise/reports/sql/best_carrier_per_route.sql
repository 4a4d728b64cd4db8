WITH routed AS (
    SELECT o.*, c.region AS customer_region FROM deliveries o JOIN dim_customer c USING (customer_id)
), routes AS (
    SELECT warehouse_id, customer_region, priority_level, count(*) AS route_orders, 100 * avg(is_late) AS route_late_pct
    FROM routed GROUP BY ALL
), proven AS (
    SELECT warehouse_id, customer_region, priority_level, carrier_id, count(*) AS carrier_orders,
        100 * sum(is_late) / count(*) AS carrier_late_pct, avg(shipping_cost) AS carrier_avg_cost
    FROM routed SEMI JOIN raw_carriers USING (carrier_id)
    GROUP BY 1, 2, 3, 4
    HAVING carrier_orders >= 10
)
SELECT warehouse_id, customer_region, priority_level, count(*) OVER route AS candidates,
    carrier_id, carrier_orders, carrier_late_pct, carrier_avg_cost, route_orders, route_late_pct
FROM proven NATURAL JOIN routes
WINDOW route AS (PARTITION BY warehouse_id, customer_region, priority_level)
QUALIFY row_number() OVER (route ORDER BY carrier_late_pct, carrier_orders DESC, carrier_id) = 1
