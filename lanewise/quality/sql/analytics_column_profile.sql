WITH stated AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM analytics) ON COLUMNS(*)),
    different AS (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM analytics) ON COLUMNS(*))
SELECT name AS column_name,
    CASE WHEN name LIKE '%date' THEN 'date' WHEN name LIKE '%key' THEN 'int' WHEN name LIKE 'total%' THEN 'bigint'
        WHEN name IN ('shipping_cost_ratio', 'avg_unit_price', 'avg_discount', 'lines_total_value') THEN 'double'
        ELSE 'string'
    END AS dtype,
    orders - stated.value AS n_null,
    round((100 * n_null / orders)::DECIMAL(38, 10), 2)::DOUBLE AS pct_null,
    different.value AS n_unique
FROM stated JOIN different USING (name) JOIN (SELECT count(*) AS orders FROM clean) ON stated.value < orders
