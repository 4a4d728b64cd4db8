SELECT order_id, order_date, actual_delivery_date, warehouse_id, country, order_value::DOUBLE AS order_value,
    shipping_cost::DOUBLE AS shipping_cost, delay_days, is_late, total_items, main_product_id,
    product_name AS main_product_name
FROM fact LEFT JOIN dim_product ON product_id = main_product_id
