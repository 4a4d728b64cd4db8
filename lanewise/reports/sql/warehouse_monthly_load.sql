SELECT warehouse_name, order_year_month, count(*) AS total_orders, sum(total_items)::BIGINT AS total_items_shipped
FROM fact JOIN dim_warehouse USING (warehouse_id)
GROUP BY ALL
