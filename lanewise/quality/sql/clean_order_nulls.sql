SELECT name AS column_name, order_id - value AS missing_count,
    round((100 * missing_count / order_id)::DECIMAL(38, 10), 2)::DOUBLE AS missing_pct
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM clean) ON COLUMNS(* EXCLUDE (order_id)))
WHERE value < order_id
