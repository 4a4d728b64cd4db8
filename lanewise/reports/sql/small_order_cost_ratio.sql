SELECT if(order_value < 100, 'under_100', '100_and_over') AS value_band, count(*) AS total_orders,
    sum(order_value)::DOUBLE AS total_revenue, sum(shipping_cost)::DOUBLE AS total_shipping_cost,
    100 * avg(shipping_cost / nullif(order_value, 0)) AS avg_ratio_pct,
    100 * total_shipping_cost / nullif(total_revenue, 0) AS pooled_ratio_pct
FROM clean
GROUP BY 1
