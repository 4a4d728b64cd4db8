SELECT count(*) AS total_orders,
    count(*) FILTER (order_status = 'Delivered') AS total_delivered,
    coalesce(sum(order_value), 0)::DOUBLE AS total_revenue,
    round(coalesce(sum(shipping_cost), 0), 2)::DOUBLE AS total_shipping_cost,
    round(avg(order_value)::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value,
    round(avg(shipping_cost)::DECIMAL(38, 10), 2)::DOUBLE AS avg_shipping_cost,
    round(avg(lead_time_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time_days,
    round(avg(delay_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_delay_days,
    round((100 * avg(1 - is_late))::DECIMAL(38, 10), 2)::DOUBLE AS on_time_delivery_rate_pct,
    count(*) FILTER (is_late = 1) AS late_orders_count,
    round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_orders_pct,
    coalesce(round((avg(delay_days) FILTER (is_late = 1))::DECIMAL(38, 10), 2)::DOUBLE, 0) AS avg_delay_when_late_days,
    round(avg(shipping_cost_ratio)::DECIMAL(38, 10), 4)::DOUBLE AS avg_shipping_cost_ratio,
    coalesce(sum(total_items), 0)::BIGINT AS total_items_shipped
FROM fact
