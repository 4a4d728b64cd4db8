SELECT product_id, category, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (is_late = 1) AS late_order_count, 100 * late_order_count / order_count AS late_rate_pct,
    sum(line_total)::DOUBLE AS line_value, sum(line_total * is_late)::DOUBLE AS late_line_value,
    sum(quantity * weight) AS shipped_weight
FROM clean_lines JOIN deliveries USING (order_id) LEFT JOIN dim_product USING (product_id)
GROUP BY 1, 2
