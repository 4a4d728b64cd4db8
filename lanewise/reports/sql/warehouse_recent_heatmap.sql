WITH rates AS (
    SELECT warehouse_id, warehouse_name, order_year_month, 100 * avg(is_late) AS rate
    FROM deliveries JOIN dim_warehouse USING (warehouse_id)
    GROUP BY ALL
)
SELECT warehouse_name, order_year_month, round(avg(rate)::DECIMAL(38, 10), 1)::DOUBLE AS late_rate_pct
FROM rates
WHERE warehouse_name IS NOT NULL
    AND order_year_month IN (SELECT DISTINCT order_year_month FROM rates ORDER BY 1 DESC LIMIT 12)
GROUP BY ALL
