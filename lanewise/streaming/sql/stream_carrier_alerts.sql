WITH first_deliveries AS (
    SELECT DISTINCT ON (order_id) * FROM messages
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND actual_delivery_date IS NOT NULL
    ORDER BY updated_at, update_id
)
SELECT carrier_id, date_trunc('week', updated_on)::DATE AS week_start, count(*) AS deliveries,
    count(*) FILTER (actual_delivery_date > expected_delivery_date) AS late_deliveries,
    100 * late_deliveries / count(*) AS late_rate_pct,
    if(late_rate_pct >= 25, 'CRITICAL', if(late_rate_pct >= 15, 'WARNING', 'NORMAL')) AS late_rate_status
FROM first_deliveries
GROUP BY 1, 2
