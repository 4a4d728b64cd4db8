WITH roles AS (
    SELECT carrier_id, row_number() OVER (ORDER BY sum(is_late) / count(*) DESC, carrier_id) <= 3 AS worst,
        10 * sum(is_late) < count(*) AS punctual
    FROM deliveries GROUP BY 1
), rated AS (
    SELECT *, avg(is_late) FILTER (punctual AND NOT worst) OVER (PARTITION BY region) AS reliable_rate
    FROM deliveries JOIN roles USING (carrier_id)
)
SELECT region, count(*) AS total_orders, count(*) FILTER (is_late = 1) AS late_orders,
    100 * max(reliable_rate) AS reliable_late_pct, count(reliable_rate) FILTER (worst) AS moved_orders,
    sum(coalesce(if(worst, reliable_rate, NULL), is_late)) AS expected_late_orders,
    100 * avg(is_late) AS late_rate_before_pct, 100 * expected_late_orders / total_orders AS late_rate_after_pct
FROM rated
GROUP BY 1
