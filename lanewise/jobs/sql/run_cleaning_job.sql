WITH stated AS (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (source_row))) FROM raw_orders) ON COLUMNS(*)),
    different AS (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM raw_orders) ON COLUMNS(*)),
    kept AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM clean) ON COLUMNS(*)),
    sizes AS (SELECT (SELECT count(*) FROM raw_orders) AS rows_before, (SELECT count(*) FROM clean) AS rows_after)
SELECT 'orders' AS dataset, name AS column_name, 'string' AS dtype, rows_before - stated.value AS missing_before,
    round((100 * missing_before / nullif(rows_before, 0))::DECIMAL(38, 10), 2)::DOUBLE AS missing_pct_before,
    rows_after - kept.value AS missing_after, different.value AS n_unique,
    rows_before, rows_after, rows_before - rows_after AS rows_dropped,
    (SELECT count(*) FROM raw_order_lines) AS lines_before, (SELECT count(*) FROM clean_lines) AS lines_after
FROM stated JOIN different USING (name) JOIN kept USING (name) JOIN sizes ON true
