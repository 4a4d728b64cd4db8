SELECT delay_bucket,
    list_position(['1-3 days late', '4-7 days late', '8-14 days late', '>14 days late'], delay_bucket) AS bucket_order,
    count(*) AS order_count,
    round((100 * order_count / sum(order_count) OVER ())::DECIMAL(38, 10), 2)::DOUBLE AS pct_of_late_orders,
    round((100 * sum(order_count) OVER (ORDER BY bucket_order) / sum(order_count) OVER ())::DECIMAL(38, 10), 2)::DOUBLE
        AS cumulative_pct
FROM deliveries
WHERE is_late = 1
GROUP BY 1
