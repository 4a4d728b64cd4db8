WITH RECURSIVE passes AS (
    SELECT carrier_id, 0 AS rounds, count(*) AS cost_count, list(shipping_cost::DOUBLE) AS costs
    FROM first_orders
    WHERE order_id IS NOT NULL AND shipping_cost IS NOT NULL
    GROUP BY 1
    UNION ALL
    SELECT carrier_id, rounds + 1, cost_count, [cost FOR cost IN costs IF abs(cost - mean) <= reach] AS kept
    FROM (SELECT *, list_avg(costs) AS mean, 3.5 * list_stddev_pop(costs) + 1e-9 AS reach FROM passes)
    WHERE len(kept) < len(costs)
)
SELECT DISTINCT ON (carrier_id) carrier_id, rounds, cost_count, len(costs) AS kept_count, list_avg(costs) AS kept_mean,
    list_stddev_pop(costs) AS kept_std, list_min(costs) AS kept_min, list_max(costs) AS kept_max
FROM passes
ORDER BY rounds DESC
