SELECT order_status, count(*) AS nb_orders,
    round((100 * nb_orders / (SELECT count(*) FROM clean))::DECIMAL(38, 10), 2)::DOUBLE AS share_pct,
    sum(order_value)::DOUBLE AS total_revenue
FROM clean
GROUP BY 1
