SELECT customer_segment, industry, count(*) AS total_orders,
    count(*) FILTER (order_status = 'Delivered') AS delivered_orders,
    count(*) FILTER (order_status = 'Cancelled') AS cancelled_orders,
    coalesce(sum(total_items), 0)::BIGINT AS total_items_shipped,
    sum(order_value)::DOUBLE AS total_revenue, sum(shipping_cost)::DOUBLE AS total_shipping_cost,
    avg(order_value) AS avg_order_value, avg(shipping_cost) AS avg_shipping_cost,
    if(total_revenue = 0, 0, 100 * total_shipping_cost / total_revenue) AS shipping_cost_ratio_pct,
    sum(order_value * is_late)::DOUBLE AS late_revenue,
    avg(lead_time_days) AS avg_lead_time_days, avg(delay_days) AS avg_delay_days,
    avg(delay_days) FILTER (is_late = 1) AS avg_delay_when_late, count(*) FILTER (is_late = 1) AS late_orders,
    100 * avg(1 - is_late) AS on_time_rate_pct, 100 * avg(is_late) AS late_rate_pct, max(delay_days) AS max_delay_days
FROM fact LEFT JOIN dim_customer USING (customer_id)
GROUP BY 1, 2
