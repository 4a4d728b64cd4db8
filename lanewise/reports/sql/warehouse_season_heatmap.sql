SELECT warehouse_name,
    100 * avg(is_late) FILTER (order_month = 1) AS late_pct_jan,
    100 * avg(is_late) FILTER (order_month = 2) AS late_pct_feb,
    100 * avg(is_late) FILTER (order_month = 3) AS late_pct_mar,
    100 * avg(is_late) FILTER (order_month = 4) AS late_pct_apr,
    100 * avg(is_late) FILTER (order_month = 5) AS late_pct_may,
    100 * avg(is_late) FILTER (order_month = 6) AS late_pct_jun,
    100 * avg(is_late) FILTER (order_month = 7) AS late_pct_jul,
    100 * avg(is_late) FILTER (order_month = 8) AS late_pct_aug,
    100 * avg(is_late) FILTER (order_month = 9) AS late_pct_sep,
    100 * avg(is_late) FILTER (order_month = 10) AS late_pct_oct,
    100 * avg(is_late) FILTER (order_month = 11) AS late_pct_nov,
    100 * avg(is_late) FILTER (order_month = 12) AS late_pct_dec
FROM deliveries JOIN dim_warehouse USING (warehouse_id)
GROUP BY 1
