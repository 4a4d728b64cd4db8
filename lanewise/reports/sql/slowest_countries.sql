WITH countries AS (
    SELECT country, region, count(*) AS total_orders,
        round(avg(lead_time_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
        round(avg(delay_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_delay_days,
        round(avg(shipping_cost)::DECIMAL(38, 10), 2)::DOUBLE AS avg_shipping_cost
    FROM deliveries GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY avg_lead_time_days DESC, country NULLS LAST, region NULLS LAST))::INT AS place, *
FROM countries
WHERE total_orders > 50
QUALIFY place <= 15
