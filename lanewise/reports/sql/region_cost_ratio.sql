SELECT region, round((100 * avg(shipping_cost_ratio))::DECIMAL(38, 10), 2)::DOUBLE AS avg_shipping_ratio_pct,
    round(sum(shipping_cost), 2)::DOUBLE AS total_shipping_cost, sum(order_value)::DOUBLE AS total_order_value,
    round((100 * sum(shipping_cost) / nullif(total_order_value, 0))::DECIMAL(38, 10), 2)::DOUBLE AS actual_ratio_pct
FROM deliveries
GROUP BY 1
