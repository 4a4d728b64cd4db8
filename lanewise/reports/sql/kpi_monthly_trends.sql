SELECT order_year, order_month, order_year_month, count(*) AS total_orders, sum(order_value)::DOUBLE AS total_revenue,
    round(sum(shipping_cost), 2)::DOUBLE AS total_shipping,
    round(avg(lead_time_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time,
    round(avg(delay_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_delay,
    count(*) FILTER (is_late = 1) AS late_orders, coalesce(sum(total_items), 0)::BIGINT AS total_items,
    round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct,
    round((100 * total_orders / lag(total_orders) OVER months - 100)::DECIMAL(38, 10), 2)::DOUBLE AS mom_orders_growth,
    round((100 * total_revenue / nullif(lag(total_revenue) OVER months, 0) - 100)::DECIMAL(38, 10), 2)::DOUBLE
        AS mom_revenue_growth
FROM fact
GROUP BY 1, 2, 3
WINDOW months AS (ORDER BY order_year_month)
