WITH k AS (
    SELECT carrier_id, unnest(['on_time_rate', 'late_rate', 'lead_time', 'cost_ratio', 'delay_when_late']) AS kpi,
        unnest([avg(100 - 100 * is_late), avg(100 * is_late), avg(lead_time_days),
            100 * sum(shipping_cost) / nullif(sum(order_value), 0), avg(delay_days) FILTER (is_late = 1)]) AS kpi_value,
        unnest([NULL, [5, 15, 25], [5, 10, 15], [5, 8, 12], [2, 5, 10]]) AS limits
    FROM deliveries
    GROUP BY ROLLUP (carrier_id)
)
SELECT carrier_id, kpi, kpi_value,
    ['Excellent', 'Good', 'Acceptable', 'Poor'][1 + if(kpi = 'on_time_rate',
        (v <= 92)::INT + (v < 85)::INT + (v < 75)::INT,
        (v >= limits[1])::INT + (v >= limits[2])::INT + (v > limits[3])::INT)] AS grade
FROM (SELECT *, round(kpi_value, 10) AS v FROM k)
