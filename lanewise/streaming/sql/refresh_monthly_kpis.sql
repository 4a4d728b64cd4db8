WITH touched AS (
    SELECT order_date FROM winning_updates
    UNION SELECT order_date FROM clean SEMI JOIN winning_updates USING (order_id)
), kpis AS (
    SELECT strftime(order_date, '%Y-%m') AS order_year_month, carrier_id, count(*) AS total_orders,
        count(*) FILTER (actual_delivery_date > expected_delivery_date) AS late_orders,
        coalesce(sum(order_value), 0)::DOUBLE AS total_revenue,
        coalesce(sum(shipping_cost), 0)::DOUBLE AS total_shipping_cost
    FROM merged_orders GROUP BY ALL
)
SELECT *, order_year_month IN (SELECT strftime(order_date, '%Y-%m') FROM touched) AS refreshed FROM kpis
