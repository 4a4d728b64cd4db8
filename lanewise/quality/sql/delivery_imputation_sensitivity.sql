SELECT carrier_id, count(*) AS total_orders, count(*) FILTER (same_carrier AND same_day) AS stated_orders,
    100 * avg(is_late) AS late_rate_pct, 100 * avg(is_late) FILTER (same_carrier AND same_day) AS stated_late_pct,
    100 * avg(if(same_day, is_late, 1)) AS worst_case_late_pct
FROM (
    SELECT o.carrier_id, is_late, o.carrier_id = stated.carrier_id AS same_carrier,
        o.actual_delivery_date = stated.actual_delivery_date AS same_day
    FROM deliveries o JOIN first_orders stated USING (order_id)
)
GROUP BY 1
