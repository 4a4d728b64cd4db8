-- The clean tables and the star schema as common table expressions over the raw tables.
WITH RECURSIVE statuses AS (
    SELECT unnest(['Delivered', 'In Transit', 'Pending', 'Cancelled', 'Returned']) AS status
), priorities AS (
    SELECT unnest(['Standard', 'High', 'Critical']) AS priority
), parsed_orders AS (
    SELECT source_row, COLUMNS('_id$'), region, country, status AS order_status, priority AS priority_level,
        try_cast(regexp_extract(COLUMNS('_date$'), '^\d{4}-\d\d-\d\d$') AS DATE),
        try_cast(regexp_extract(COLUMNS('cost|value'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DECIMAL(30, 12))
    FROM raw_orders
    LEFT JOIN statuses
        ON lower(status) = lower(regexp_replace(order_status, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'))
    LEFT JOIN priorities
        ON lower(priority) = lower(regexp_replace(priority_level, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'))
), first_orders AS (
    FROM parsed_orders WHERE source_row IN (SELECT min(source_row) FROM raw_orders GROUP BY order_id)
), commonest AS (
    SELECT coalesce((
        SELECT carrier_id FROM first_orders WHERE carrier_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ), 'CAR001') AS mode_carrier
), carried_orders AS (
    SELECT * REPLACE (coalesce(carrier_id, (FROM commonest)) AS carrier_id) FROM first_orders
), half_filled AS (
    SELECT *, coalesce(shipping_cost, round(median(shipping_cost) OVER (PARTITION BY carrier_id), 9)) AS filled
    FROM carried_orders
), filled_orders AS (
    SELECT *, round(coalesce(filled, round(median(filled) OVER (), 9), 0), 2) AS cost_before FROM half_filled
), scored_orders AS (
    SELECT *, (cost_before - avg(cost_before) OVER ()) / nullif(stddev_pop(cost_before) OVER (), 0) AS z_score,
        (quantile_cont(cost_before::DOUBLE, 0.99) OVER ())::DECIMAL(20, 4) AS cost_p99
    FROM filled_orders
), clean AS (
    SELECT order_id, customer_id, order_date, expected_delivery_date,
        if(coalesce(actual_delivery_date, expected_delivery_date) < order_date,
            order_date + 5, coalesce(actual_delivery_date, expected_delivery_date)) AS actual_delivery_date,
        carrier_id, warehouse_id, region, country, coalesce(order_status, 'Delivered') AS order_status,
        greatest(if(round(abs(z_score), 10) > 3.5, cost_p99, cost_before), 0) AS shipping_cost,
        abs(round(coalesce(order_value, 0), 2)) AS order_value,
        coalesce(priority_level, 'Standard') AS priority_level
    FROM scored_orders
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
), parsed_lines AS (
    SELECT source_row, order_line_id, order_id, product_id,
        try_cast(regexp_extract(COLUMNS('quantity|unit_price|discount'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
            AS DECIMAL(20, 6))
    FROM raw_order_lines
), first_lines AS (
    FROM parsed_lines WHERE source_row IN (SELECT min(source_row) FROM raw_order_lines GROUP BY order_line_id)
), clean_lines AS (
    SELECT order_line_id, order_id, product_id, quantity, unit_price,
        least(greatest(coalesce(discount, 0), 0), 1) AS rebate, round(quantity * unit_price * (1 - rebate), 2) AS line_total
    FROM first_lines
    WHERE order_line_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND unit_price > 0
        AND order_id IN (SELECT order_id FROM clean)
), dim_customer AS (
    SELECT DISTINCT ON (customer_id) * EXCLUDE (source_row) FROM raw_customers ORDER BY source_row
), dim_product AS (
    SELECT DISTINCT ON (product_id) * EXCLUDE (source_row) FROM raw_products ORDER BY source_row
), dim_carrier AS (
    SELECT DISTINCT ON (carrier_id) * EXCLUDE (source_row) FROM raw_carriers ORDER BY source_row
), dim_warehouse AS (
    SELECT DISTINCT ON (warehouse_id) * EXCLUDE (source_row) FROM raw_warehouses ORDER BY source_row
), dim_date AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS date, year(d)::INT AS year, quarter(d)::INT AS quarter,
        month(d)::INT AS month, monthname(d) AS month_name, strftime(d, '%b') AS month_abbr, week(d)::INT AS week,
        day(d)::INT AS day_of_month, (isodow(d) - 1)::INT AS day_of_week, dayname(d) AS day_name,
        (isodow(d) > 5)::INT AS is_weekend, strftime(d, '%Y-%m') AS year_month, year(d) || '-Q' || quarter(d) AS year_quarter
    FROM generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days(d)
), deliveries AS (
    SELECT *, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
        quarter(order_date)::INT AS order_quarter, strftime(order_date, '%Y-%m') AS order_year_month,
        round((shipping_cost / nullif(order_value, 0))::DECIMAL(38, 12), 4) AS shipping_cost_ratio,
        coalesce(actual_delivery_date - expected_delivery_date, 0)::INT AS delay_days, (delay_days > 0)::INT AS is_late,
        coalesce(actual_delivery_date - order_date, 0)::INT AS lead_time_days,
        CASE WHEN delay_days > 14 THEN '>14 days late' WHEN delay_days > 7 THEN '8-14 days late'
            WHEN delay_days > 3 THEN '4-7 days late' WHEN delay_days > 0 THEN '1-3 days late' ELSE 'On Time'
        END AS delay_bucket
    FROM clean
), line_totals AS (
    SELECT order_id, first(product_id ORDER BY line_total DESC, order_line_id) AS main_product_id,
        floor(sum(quantity))::BIGINT AS total_items, count(*) AS total_lines,
        round(avg(unit_price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_unit_price,
        round(avg(rebate)::DECIMAL(38, 10), 4)::DOUBLE AS avg_discount, sum(line_total)::DOUBLE AS lines_total_value
    FROM clean_lines GROUP BY 1
), fact AS (
    SELECT order_id, customer_id, carrier_id, warehouse_id, main_product_id,
        strftime(order_date, '%Y%m%d')::INT AS order_date_key,
        strftime(expected_delivery_date, '%Y%m%d')::INT AS expected_date_key,
        strftime(actual_delivery_date, '%Y%m%d')::INT AS actual_date_key,
        order_date, expected_delivery_date, actual_delivery_date, order_year, order_month, order_quarter, order_year_month,
        region, country, order_status, priority_level, order_value, shipping_cost, shipping_cost_ratio,
        total_items, total_lines, avg_unit_price, avg_discount, lines_total_value, delay_days, is_late, lead_time_days
    FROM deliveries LEFT JOIN line_totals USING (order_id)
), analytics AS (
    SELECT f.*, carrier_name, carrier_type, service_level, warehouse_name, city,
        w.region AS warehouse_region, w.country AS warehouse_country, category AS main_category,
        subcategory AS main_subcategory, 1 - is_late AS is_on_time, (priority_level = 'Critical')::INT AS is_critical,
        (order_value >= (SELECT quantile_cont(order_value::DOUBLE, 0.75)::DECIMAL(20, 4) FROM clean))::INT AS is_high_value,
        delay_bucket
    FROM fact f
    JOIN (SELECT order_id, delay_bucket FROM deliveries) USING (order_id)
    LEFT JOIN dim_carrier USING (carrier_id)
    LEFT JOIN dim_warehouse w USING (warehouse_id)
    LEFT JOIN dim_product ON product_id = main_product_id
), messages AS (
    SELECT DISTINCT u.* REPLACE (
            coalesce(status, 'Delivered') AS order_status, coalesce(priority, 'Standard') AS priority_level),
        make_timestamp(epoch_us(updated_at))::DATE AS updated_on
    FROM order_updates u
    LEFT JOIN statuses
        ON lower(status) = lower(regexp_replace(order_status, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'))
    LEFT JOIN priorities
        ON lower(priority) = lower(regexp_replace(priority_level, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'))
), winning_updates AS (
    SELECT DISTINCT ON (order_id) * EXCLUDE (updated_at, received_at, updated_on) FROM messages
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND order_date IS NOT NULL
    ORDER BY updated_at DESC, update_id DESC
), merged_orders AS (
    SELECT *, 'unchanged' AS origin FROM clean ANTI JOIN winning_updates USING (order_id)
    UNION ALL BY NAME
    SELECT *, if(order_id IN (SELECT order_id FROM clean), 'updated', 'inserted') AS origin FROM winning_updates
), slicer_choices AS (
    SELECT filter_set, slicer, choice FROM (FROM dashboard_filters WHERE choice IS NOT NULL)
    WHERE slicer IN ('year', 'year_quarter', 'region', 'country', 'carrier_name', 'warehouse_name', 'order_status',
            'priority_level', 'carrier_type')
        OR slicer IN ('date_from', 'date_to') AND try_cast(choice AS DATE)::VARCHAR = choice
), named_orders AS (
    SELECT o.*, carrier_name, carrier_type, warehouse_name
    FROM deliveries o LEFT JOIN dim_carrier USING (carrier_id) LEFT JOIN dim_warehouse USING (warehouse_id)
), failed_slicers AS (
    SELECT filter_set, order_id FROM slicer_choices, named_orders
    GROUP BY filter_set, order_id, slicer
    HAVING bool_or(CASE slicer
        WHEN 'date_from' THEN order_date::VARCHAR >= choice
        WHEN 'date_to' THEN order_date::VARCHAR <= choice
        WHEN 'year' THEN order_year::VARCHAR = choice
        WHEN 'year_quarter' THEN order_year || '-Q' || order_quarter = choice
        WHEN 'region' THEN region = choice
        WHEN 'country' THEN country = choice
        WHEN 'carrier_name' THEN carrier_name = choice
        WHEN 'warehouse_name' THEN warehouse_name = choice
        WHEN 'order_status' THEN order_status = choice
        WHEN 'priority_level' THEN priority_level = choice
        WHEN 'carrier_type' THEN carrier_type = choice END) IS NOT TRUE
), saved_sets AS (
    SELECT DISTINCT filter_set FROM dashboard_filters
), orders_in_sets AS (
    FROM (FROM saved_sets, named_orders) ANTI JOIN failed_slicers USING (filter_set, order_id)
)
