SELECT order_id, order_date, expected_delivery_date, actual_delivery_date, order_year, order_month, order_quarter,
    order_year_month, o.region, o.country, order_status, priority_level, order_value::DOUBLE AS order_value,
    shipping_cost::DOUBLE AS shipping_cost, shipping_cost_ratio::DOUBLE AS shipping_cost_ratio,
    total_items, total_lines, delay_days, is_late, lead_time_days, c.* EXCLUDE (carrier_id),
    w.* EXCLUDE (warehouse_id) RENAME (city AS warehouse_city, region AS warehouse_region, country AS warehouse_country),
    customer_segment, industry, main_product_id,
    product_name AS main_product_name, category AS main_category, subcategory AS main_subcategory,
    (SELECT year_month FROM dim_date WHERE date = expected_delivery_date) AS expected_year_month,
    (SELECT year_quarter FROM dim_date WHERE date = expected_delivery_date) AS expected_year_quarter,
    (SELECT year_month FROM dim_date WHERE date = actual_delivery_date) AS actual_year_month,
    (SELECT year_quarter FROM dim_date WHERE date = actual_delivery_date) AS actual_year_quarter,
    ['On Time', 'Late'][is_late + 1] AS delivery_status, delay_bucket
FROM deliveries o
LEFT JOIN line_totals USING (order_id)
LEFT JOIN dim_carrier c USING (carrier_id)
LEFT JOIN dim_warehouse w USING (warehouse_id)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product ON product_id = main_product_id
