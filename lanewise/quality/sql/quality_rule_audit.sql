SELECT unnest(['order_id_unique', 'delivery_after_order', 'cost_not_negative', 'value_positive', 'status_known',
        'priority_known', 'cost_not_outlier', 'carrier_present', 'delivery_date_present']) AS rule_name,
    'raw_orders' AS table_name, count(*) AS checked_rows,
    unnest([
        count(*) - (SELECT count(*) FROM first_orders),
        count(*) FILTER (actual_delivery_date < order_date),
        count(*) FILTER (shipping_cost < 0),
        count(*) FILTER (order_value <= 0),
        count(*) - count(order_status),
        count(*) - count(priority_level),
        count(*) FILTER (round(abs(z_score), 10) > 3.5),
        count(*) - count(carrier_id),
        count(*) - count(actual_delivery_date)]) AS violations
FROM (
    SELECT *, (shipping_cost - avg(shipping_cost) OVER ()) / nullif(stddev_pop(shipping_cost) OVER (), 0) AS z_score
    FROM parsed_orders
)
UNION ALL
SELECT unnest(['quantity_positive', 'discount_in_range']), 'raw_order_lines', count(*),
    unnest([count(*) FILTER (coalesce(quantity, 0) <= 0), count(*) FILTER (discount < 0 OR discount > 1)])
FROM parsed_lines
