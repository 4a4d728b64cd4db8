SELECT order_id, c.carrier_id, c.order_value::DOUBLE AS order_value, cost_before::DOUBLE AS cost_before, z_score,
    c.shipping_cost::DOUBLE AS cost_after
FROM clean c JOIN scored_orders USING (order_id)
WHERE round(abs(z_score), 10) > 3.5
