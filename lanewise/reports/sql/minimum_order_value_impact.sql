SELECT minimum_value, count(*) FILTER (refused) AS refused_orders,
    coalesce(sum(order_value) FILTER (refused), 0)::DOUBLE AS lost_revenue,
    coalesce(sum(shipping_cost) FILTER (refused), 0)::DOUBLE AS saved_shipping_cost,
    100 * avg(shipping_cost / nullif(order_value, 0)) FILTER (NOT refused) AS avg_ratio_pct,
    100 * sum(shipping_cost) FILTER (NOT refused) / nullif(sum(order_value) FILTER (NOT refused), 0) AS pooled_ratio_pct
FROM (
    SELECT *, order_value < minimum_value AS refused
    FROM unnest([0, 25, 50, 100, 250, 500]) AS minimums(minimum_value) LEFT JOIN clean ON true
)
GROUP BY 1
