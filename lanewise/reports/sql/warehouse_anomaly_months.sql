WITH months AS (
    SELECT warehouse_id, order_year_month, date_trunc('month', order_date) AS month, count(*) AS n,
        count(*) FILTER (is_late = 1) AS k
    FROM deliveries WHERE warehouse_id IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT m.*, coalesce(sum(b.n), 0)::BIGINT AS baseline_orders, sum(b.k) / sum(b.n) AS p
    FROM months m
    LEFT JOIN months b ON b.warehouse_id = m.warehouse_id AND date_diff('month', b.month, m.month) BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT warehouse_id, order_year_month, n AS total_orders, k AS late_orders, baseline_orders, 100 * p AS baseline_late_pct,
    round((k - n * p) / nullif(sqrt(n * p * (1 - p)), 0), 6) AS z_score, coalesce(abs(z_score) > 3.5, false) AS is_anomaly
FROM compared
