WITH k AS (
    SELECT carrier_id, count(*) AS total_orders, count(*) FILTER (is_late = 1) AS late_orders,
        round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct
    FROM deliveries GROUP BY 1
)
SELECT *, (rank() OVER (ORDER BY late_rate_pct))::INT AS late_rate_rank, (row_number() OVER worst)::INT AS worst_position,
    round((100 * sum(late_orders) OVER worst / nullif(sum(late_orders) OVER (), 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS cumulative_late_share_pct,
    round((100 * sum(total_orders) OVER worst / sum(total_orders) OVER ())::DECIMAL(38, 10), 2)::DOUBLE
        AS cumulative_volume_share_pct
FROM k
WINDOW worst AS (ORDER BY late_rate_pct DESC, carrier_id)
