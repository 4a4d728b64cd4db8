SELECT order_date, count(*) AS order_count, sum(copies - 1)::BIGINT AS repeated_rows,
    sum(abs(round(coalesce(order_value, 0), 2)))::DOUBLE AS booked_value
FROM first_orders JOIN (SELECT order_id, count(*) AS copies FROM raw_orders GROUP BY 1) USING (order_id)
GROUP BY 1
