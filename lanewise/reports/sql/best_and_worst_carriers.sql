WITH k AS (
    SELECT carrier_id, carrier_name, count(*) AS total_orders,
        round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct,
        round(avg(lead_time_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time_days,
        round((avg(delay_days) FILTER (is_late = 1))::DECIMAL(38, 10), 2)::DOUBLE AS avg_delay_when_late,
        round((avg(late_rate_pct) OVER ())::DECIMAL(38, 10), 2)::DOUBLE AS avg_carrier_late_rate
    FROM deliveries LEFT JOIN dim_carrier USING (carrier_id)
    GROUP BY 1, 2
)
SELECT 'best' AS side, (row_number() OVER (ORDER BY late_rate_pct, carrier_id))::INT AS place, * FROM k QUALIFY place <= 3
UNION ALL
SELECT 'worst', (row_number() OVER (ORDER BY late_rate_pct DESC, carrier_id))::INT AS place, * FROM k QUALIFY place <= 3
