SELECT * REPLACE (order_value::DOUBLE AS order_value, shipping_cost::DOUBLE AS shipping_cost,
    shipping_cost_ratio::DOUBLE AS shipping_cost_ratio)
FROM analytics
