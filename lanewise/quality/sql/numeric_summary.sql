WITH measures AS (SELECT ['order_value', 'shipping_cost', 'delay_days', 'lead_time_days', 'shipping_cost_ratio'] AS names),
numbers AS (
    SELECT unnest(names) AS measure,
        unnest([order_value, shipping_cost, delay_days, lead_time_days, shipping_cost_ratio])::DOUBLE AS x
    FROM measures LEFT JOIN deliveries ON true
)
SELECT measure, count(x) AS value_count,
    round(avg(x)::DECIMAL(38, 10), 2)::DOUBLE AS mean_value,
    round(stddev_samp(x)::DECIMAL(38, 10), 2)::DOUBLE AS std_value,
    round(min(x)::DECIMAL(38, 10), 2)::DOUBLE AS min_value,
    round(quantile_cont(x, 0.25)::DECIMAL(38, 10), 2)::DOUBLE AS p25,
    round(quantile_cont(x, 0.5)::DECIMAL(38, 10), 2)::DOUBLE AS p50,
    round(quantile_cont(x, 0.75)::DECIMAL(38, 10), 2)::DOUBLE AS p75,
    round(max(x)::DECIMAL(38, 10), 2)::DOUBLE AS max_value
FROM numbers
GROUP BY 1
