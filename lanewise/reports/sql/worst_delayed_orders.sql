SELECT (row_number() OVER (ORDER BY delay_days DESC, order_id))::INT AS place,
    order_id, order_date, expected_delivery_date, actual_delivery_date, delay_days, region, country, priority_level,
    order_value::DOUBLE AS order_value
FROM deliveries
WHERE delay_days > 0
QUALIFY place <= 20
