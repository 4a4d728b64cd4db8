SELECT *,
    (SELECT count(*) FROM clean WHERE order_date = date) AS orders_placed,
    (SELECT count(*) FROM clean WHERE expected_delivery_date = date) AS orders_due,
    (SELECT count(*) FROM clean WHERE actual_delivery_date = date) AS orders_delivered
FROM dim_date
