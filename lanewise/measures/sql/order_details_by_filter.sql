SELECT filter_set, order_id, order_date, country, region, carrier_name, warehouse_name, priority_level, delay_days,
    order_value::DOUBLE AS order_value, order_status
FROM orders_in_sets
