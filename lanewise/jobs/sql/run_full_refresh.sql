SELECT unnest([1, 2, 3, 4]) AS stage_no, unnest(['clean', 'transform', 'load', 'kpi']) AS stage,
    count(*) AS order_count, count(*) FILTER (is_late = 1) AS late_orders,
    coalesce(sum(order_value), 0)::DOUBLE AS total_revenue,
    round(coalesce(sum(shipping_cost), 0), 2)::DOUBLE AS total_shipping_cost
FROM deliveries
