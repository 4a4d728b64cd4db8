SELECT * REPLACE (shipping_cost::DOUBLE AS shipping_cost, order_value::DOUBLE AS order_value)
FROM clean
