WITH members AS (
    SELECT *, unnest([
        {'view_name': 'v_kpi_global', 'group_key': NULL, 'sub_key': NULL, 'group_name': NULL},
        ('v_kpi_by_carrier', carrier_id, NULL, carrier_name),
        ('v_kpi_by_warehouse', warehouse_id, NULL, warehouse_name),
        ('v_kpi_by_region', region, country, NULL),
        ('v_kpi_monthly', order_year_month, NULL, NULL),
        ('v_kpi_by_priority', priority_level, NULL, NULL)], recursive := true)
    FROM analytics
    UNION ALL BY NAME SELECT 'v_kpi_global' AS view_name
)
SELECT view_name, group_key, sub_key, group_name, count(order_id) AS total_orders,
    count(*) FILTER (order_status = 'Delivered') AS total_delivered,
    count(*) FILTER (is_late = 1) AS late_orders,
    sum(order_value)::DOUBLE AS total_revenue,
    round(sum(shipping_cost), 2)::DOUBLE AS total_shipping_cost,
    sum(total_items)::BIGINT AS total_items,
    round(avg(order_value)::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value,
    round(avg(shipping_cost)::DECIMAL(38, 10), 2)::DOUBLE AS avg_shipping_cost,
    round(avg(lead_time_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time_days,
    round(avg(delay_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_delay_days,
    round((avg(delay_days) FILTER (is_late = 1))::DECIMAL(38, 10), 2)::DOUBLE AS avg_delay_when_late,
    round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct,
    round((100 * avg(is_on_time))::DECIMAL(38, 10), 2)::DOUBLE AS on_time_rate_pct,
    round((100 * total_orders / (SELECT nullif(count(*), 0) FROM clean))::DECIMAL(38, 10), 2)::DOUBLE AS share_pct,
    round((100 * total_revenue / (SELECT nullif(sum(order_value), 0) FROM clean))::DECIMAL(38, 10), 2)::DOUBLE
        AS revenue_share_pct
FROM members
GROUP BY 1, 2, 3, 4
