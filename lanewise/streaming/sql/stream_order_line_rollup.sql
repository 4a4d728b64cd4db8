SELECT order_id, order_date, total_lines, total_items, lines_total_value
FROM clean JOIN line_totals USING (order_id)
