SELECT order_line_id, order_id, product_id, quantity::DOUBLE AS quantity, unit_price::DOUBLE AS unit_price,
    rebate::DOUBLE AS discount, line_total::DOUBLE AS line_total
FROM clean_lines
