SELECT customer_id, customer_segment, count(*) AS total_orders, count(*) FILTER (is_late = 1) AS late_orders,
    sum(order_value)::DOUBLE AS total_revenue, sum(order_value * is_late)::DOUBLE AS late_revenue,
    100 * sum(shipping_cost) / nullif(total_revenue, 0) AS shipping_ratio_pct,
    list_max([len(run) FOR run IN split(string_agg(is_late::VARCHAR, '' ORDER BY order_date, order_id), '0')])
        AS longest_late_run,
    max(order_date) AS last_order_date
FROM deliveries LEFT JOIN dim_customer USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY 1, 2
