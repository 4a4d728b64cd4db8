SELECT order_year_month, sum(order_value)::DOUBLE AS total_revenue,
    round(sum(shipping_cost), 2)::DOUBLE AS total_shipping_cost,
    round((100 * sum(shipping_cost) / nullif(total_revenue, 0))::DECIMAL(38, 10), 2)::DOUBLE AS shipping_ratio_pct
FROM deliveries
GROUP BY 1
