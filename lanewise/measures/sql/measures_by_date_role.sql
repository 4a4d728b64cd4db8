WITH roles AS (
    SELECT unnest(['ordered', 'due', 'delivered']) AS date_role
), dated AS (
    SELECT f.*, d.date AS day, d.year_month
    FROM (FROM fact, roles) f LEFT JOIN dim_date d
        ON d.date_key = CASE date_role WHEN 'ordered' THEN order_date_key WHEN 'due' THEN expected_date_key ELSE actual_date_key END
), months AS (
    FROM roles, (SELECT year_month, date FROM dim_date WHERE day_of_month = 1 UNION ALL SELECT NULL, NULL)
), base AS (
    SELECT m.date_role, m.year_month, count(order_id) AS total_orders,
        count(*) FILTER (order_status = 'Delivered') AS delivered_orders,
        count(*) FILTER (order_status = 'Cancelled') AS cancelled_orders,
        coalesce(sum(total_items), 0)::BIGINT AS total_items_shipped,
        coalesce(sum(order_value), 0)::DOUBLE AS total_revenue,
        coalesce(sum(shipping_cost), 0)::DOUBLE AS total_shipping_cost,
        avg(order_value) AS avg_order_value, avg(shipping_cost) AS avg_shipping_cost,
        if(total_revenue = 0, 0, 100 * total_shipping_cost / total_revenue) AS shipping_cost_ratio_pct,
        coalesce(sum(order_value * is_late), 0)::DOUBLE AS late_revenue,
        avg(lead_time_days) AS avg_lead_time_days, avg(delay_days) AS avg_delay_days,
        avg(delay_days) FILTER (is_late = 1) AS avg_delay_when_late, count(*) FILTER (is_late = 1) AS late_orders,
        coalesce(100 * avg(1 - is_late), 0) AS on_time_rate_pct, coalesce(100 * avg(is_late), 0) AS late_rate_pct,
        max(delay_days) AS max_delay_days
    FROM months m LEFT JOIN dated o ON m.date_role = o.date_role AND m.year_month IS NOT DISTINCT FROM o.year_month
    GROUP BY 1, 2
), past AS (
    SELECT m.date_role, m.year_month, count(*) FILTER (date_diff('month', day, m.date) = 1) AS orders_before,
        sum(order_value) FILTER (date_diff('month', day, m.date) = 12) AS revenue_before,
        count(*) FILTER (year(day) = year(m.date)) AS orders_ytd,
        sum(if(year(day) = year(m.date), order_value, 0))::DOUBLE AS revenue_ytd,
        coalesce(100 * avg(is_late) FILTER (date_diff('month', day, m.date) <= 2), 0) AS late_rate_3m_pct
    FROM months m LEFT JOIN dated o ON m.date_role = o.date_role AND o.year_month <= m.year_month
    GROUP BY 1, 2
)
SELECT base.*,
    if(year_month NOTNULL, coalesce(100 * total_orders / nullif(orders_before, 0) - 100, 0), NULL) AS orders_mom_growth_pct,
    if(year_month NOTNULL, coalesce(100 * total_revenue / nullif(revenue_before, 0) - 100, 0), NULL) AS revenue_yoy_growth_pct,
    orders_ytd, revenue_ytd, late_rate_3m_pct
FROM base LEFT JOIN past USING (date_role, year_month)
