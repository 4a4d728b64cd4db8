SELECT country, count(*) AS total_orders, 100 * sum(is_late) / count(*) AS late_rate_pct,
    if(late_rate_pct >= 25, '#C0392B', if(late_rate_pct >= 15, '#E67E22', '#27AE60')) AS late_rate_color
FROM deliveries
GROUP BY 1
