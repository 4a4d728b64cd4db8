WITH states AS (
    SELECT DISTINCT ON (order_id) *, max(updated_on) OVER () AS today FROM messages
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY updated_at DESC, update_id DESC
)
SELECT order_id, if(actual_delivery_date IS NULL, 'overdue', 'delivered_late') AS alert,
    (coalesce(actual_delivery_date, today) - expected_delivery_date)::INT AS days_late,
    order_status, carrier_id, warehouse_id, expected_delivery_date, order_value::DOUBLE AS order_value, update_id
FROM states
WHERE actual_delivery_date > expected_delivery_date
    OR actual_delivery_date IS NULL AND order_status IN ('Pending', 'In Transit') AND expected_delivery_date < today
