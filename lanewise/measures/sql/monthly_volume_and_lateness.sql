SELECT * EXCLUDE (month), (
    SELECT coalesce(100 * avg(is_late), 0) FROM deliveries
    WHERE date_diff('month', order_date, month) BETWEEN 0 AND 2
) AS late_rate_3m_pct
FROM (
    SELECT order_year_month AS year_month, min(order_date) AS month, count(*) AS total_orders,
        count(*) FILTER (is_late = 1) AS late_orders, 100 * avg(is_late) AS late_rate_pct
    FROM deliveries GROUP BY 1
)
