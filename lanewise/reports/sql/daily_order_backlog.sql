SELECT warehouse_id, date AS backlog_date, count(*) AS open_orders,
    count(*) FILTER (date >= expected_delivery_date) AS overdue_orders,
    coalesce(sum(order_value) FILTER (date >= expected_delivery_date), 0)::DOUBLE AS overdue_value
FROM clean JOIN dim_date ON date >= order_date AND date < actual_delivery_date
GROUP BY 1, 2
