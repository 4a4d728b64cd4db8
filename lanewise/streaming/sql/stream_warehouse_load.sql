WITH windowed AS (
    SELECT *, updated_on - unnest(range(7))::INT AS window_start,
        epoch_us(received_at) - epoch_us(updated_at) <= epoch_us(INTERVAL 48 HOUR) AS in_time
    FROM messages
    WHERE order_status = 'In Transit' AND warehouse_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT warehouse_id, window_start, count(*) FILTER (in_time) AS dispatches,
    coalesce(sum(order_value) FILTER (in_time), 0)::DOUBLE AS dispatched_value, count(*) FILTER (NOT in_time) AS too_late
FROM windowed
GROUP BY ALL
