SELECT (SELECT count(*) FROM raw_orders) - count(*) AS duplicate_orders,
    count(*) - count(carrier_id) AS carriers_imputed,
    count(*) - count(actual_delivery_date) AS delivery_dates_imputed,
    count(*) - count(shipping_cost) AS costs_imputed,
    (SELECT count(*) FROM scored_orders WHERE round(abs(z_score), 10) > 3.5) AS cost_outliers,
    count(*) FILTER (coalesce(actual_delivery_date, expected_delivery_date) < order_date) AS incoherent_dates,
    count(*) - count(order_status) AS unknown_statuses,
    count(*) - (SELECT count(*) FROM clean) AS dropped_orders,
    (SELECT count(*) FROM raw_order_lines) - (SELECT count(*) FROM first_lines) AS duplicate_lines,
    (SELECT count(*) FROM first_lines ANTI JOIN clean USING (order_id)) AS orphan_lines,
    (FROM commonest) AS mode_carrier,
    (SELECT max(cost_p99)::DOUBLE FROM scored_orders) AS cost_p99
FROM first_orders
