WITH known AS (FROM deliveries JOIN dim_carrier USING (carrier_id))
SELECT service_level, count(*) AS total_orders, count(*) FILTER (is_late = 1) AS late_orders,
    100 * avg(is_late) AS late_rate_pct,
    late_rate_pct - (SELECT 100 * avg(is_late) FROM known WHERE service_level IN ('Express', 'Premium')) AS gap_pts,
    count(*) FILTER (priority_level <> 'Standard') AS urgent_orders,
    count(*) FILTER (priority_level <> 'Standard' AND is_late = 1) AS urgent_late_orders
FROM known
GROUP BY 1
