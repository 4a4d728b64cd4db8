WITH months AS (
    SELECT order_year_month, date_trunc('month', order_date) AS month, count(*) AS total_orders,
        count(*) FILTER (is_late = 1) AS late_orders, 100 * avg(is_late) AS rate,
        round(rate::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct
    FROM deliveries GROUP BY 1, 2
)
SELECT order_year_month, total_orders, late_orders, late_rate_pct,
    round((avg(late_rate_pct) OVER recent)::DECIMAL(38, 10), 2)::DOUBLE AS rolling_3m_late_rate,
    avg(rate) OVER recent AS rolling_unrounded_pct,
    (SELECT 100 * sum(late_orders) / sum(total_orders) FROM months earlier
        WHERE date_diff('month', earlier.month, months.month) BETWEEN 0 AND 2) AS pooled_3m_pct,
    avg(rate) OVER () AS mean_monthly_pct
FROM months
WINDOW recent AS (ORDER BY month ROWS 2 PRECEDING)
