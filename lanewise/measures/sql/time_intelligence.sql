WITH dated AS (
    SELECT o.*, m.year_month, m.year = order_year AS same_year, date_diff('month', order_date, m.date) AS months_ago
    FROM deliveries o JOIN dim_date m ON day_of_month = 1
    WHERE warehouse_id IS NOT NULL AND order_year BETWEEN 2022 AND 2024
)
SELECT warehouse_id, year_month, count(*) FILTER (months_ago = 0) AS total_orders,
    sum(if(months_ago = 0, order_value, 0))::DOUBLE AS total_revenue,
    coalesce(100 * total_orders / nullif(count(*) FILTER (months_ago = 1), 0) - 100, 0) AS orders_mom_growth_pct,
    coalesce(100 * total_revenue / nullif(sum(order_value) FILTER (months_ago = 12), 0) - 100, 0) AS revenue_yoy_growth_pct,
    count(*) FILTER (same_year AND months_ago >= 0) AS orders_ytd,
    sum(if(same_year AND months_ago >= 0, order_value, 0))::DOUBLE AS revenue_ytd,
    coalesce(100 * avg(is_late) FILTER (months_ago BETWEEN 0 AND 2), 0) AS late_rate_3m_pct
FROM dated
GROUP BY 1, 2
