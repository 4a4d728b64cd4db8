WITH quarters AS (
    SELECT order_year, order_quarter, count(*) AS total_orders, count(*) FILTER (is_late = 1) AS late_orders,
        round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct,
        round((avg(delay_days) FILTER (is_late = 1))::DECIMAL(38, 10), 2)::DOUBLE AS avg_delay_when_late
    FROM deliveries GROUP BY ALL
)
SELECT *, (
    SELECT round((100 * (q.late_orders / q.total_orders - sum(late_orders) / sum(total_orders)))::DECIMAL(38, 10), 2)::DOUBLE
    FROM quarters WHERE order_year = q.order_year AND order_quarter <> q.order_quarter) AS uplift_pts
FROM quarters q
