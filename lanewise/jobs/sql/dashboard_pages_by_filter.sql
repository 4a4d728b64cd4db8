WITH placed AS (
    SELECT o.*, unnest([
        ['all'], ['order_year_month', order_year_month], ['country', country], ['order_status', order_status],
        ['region/priority_level', region, priority_level], ['carrier_name', carrier_name],
        ['carrier_name/order_year_month', carrier_name, order_year_month], ['warehouse_name', warehouse_name],
        ['warehouse_name/order_month', warehouse_name, order_month::VARCHAR],
        ['warehouse_name/order_year_month', warehouse_name, order_year_month], ['delay_bucket', delay_bucket],
        ['main_category', main_category], ['priority_level', priority_level]]) AS place
    FROM orders_in_sets o JOIN (SELECT order_id, main_category FROM analytics) USING (order_id)
), visuals AS (
    SELECT filter_set, place[1] AS visual, place[2] AS group_key, place[3] AS sub_key, count(*) AS total_orders,
        count(*) FILTER (is_late = 1) AS late_orders, 100 * sum(is_late) / count(*) AS late_rate_pct,
        sum(order_value)::DOUBLE AS total_revenue, sum(order_value * is_late)::DOUBLE AS late_revenue,
        avg(shipping_cost) AS avg_shipping_cost,
        if(total_revenue = 0, 0, 100 * sum(shipping_cost) / total_revenue) AS shipping_cost_ratio_pct,
        avg(lead_time_days) AS avg_lead_time_days, avg(delay_days) FILTER (is_late = 1) AS avg_delay_when_late,
        max(delay_days) AS max_delay_days,
        count(*) FILTER (is_late = 1 AND priority_level = 'Critical') AS critical_late_orders
    FROM placed WHERE is_late = 1 OR place[1] <> 'delay_bucket'
    GROUP BY 1, 2, 3, 4
), fleet AS (
    SELECT filter_set, visual, group_key,
        round(avg_shipping_cost - median(avg_shipping_cost) OVER peers, 10) > 0 AS cost_above_median,
        late_rate_pct > median(late_rate_pct) OVER peers AS late_above_median,
        late_rate_pct = min(late_rate_pct) OVER peers AS is_best, late_rate_pct = max(late_rate_pct) OVER peers AS is_worst,
        avg(late_rate_pct) OVER peers AS avg_carrier_late_rate
    FROM visuals WHERE visual = 'carrier_name' AND group_key IS NOT NULL
    WINDOW peers AS (PARTITION BY filter_set)
)
FROM (SELECT *, 100 * total_orders / sum(total_orders) OVER (PARTITION BY filter_set, visual) AS order_share_pct FROM visuals)
LEFT JOIN fleet USING (filter_set, visual, group_key)
