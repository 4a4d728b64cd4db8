WITH fleet AS (
    SELECT *, true AS known FROM dim_carrier WHERE carrier_id IS NOT NULL
), k AS (
    SELECT carrier_id, carrier_name, carrier_type, service_level, known, count(order_id) AS total_orders,
        coalesce(100 * sum(is_late) / count(*), 0) AS late_rate_pct, avg(lead_time_days) AS avg_lead_time_days,
        avg(delay_days) FILTER (is_late = 1) AS avg_delay_when_late, avg(shipping_cost) AS avg_shipping_cost,
        coalesce(100 * sum(order_value) / nullif(sum(sum(order_value)) OVER (), 0), 0) AS revenue_share_pct
    FROM deliveries FULL JOIN fleet USING (carrier_id)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (known),
    late_rate_pct - (SELECT coalesce(100 * avg(is_late), 0) FROM deliveries) AS carrier_late_rate_vs_avg,
    if(known, dense_rank() OVER (PARTITION BY known ORDER BY late_rate_pct), NULL)::INT AS carrier_rank_by_late_rate,
    if(late_rate_pct >= 25, '#C0392B', if(late_rate_pct >= 15, '#E67E22', '#27AE60')) AS late_rate_color
FROM k
