SELECT o.order_id, o.order_date, o.order_status, o.order_value,
    (SELECT count(DISTINCT r.order_line_id) FROM order_lines r WHERE r.order_id = o.order_id)::BIGINT AS raw_lines
FROM clean_orders o WHERE o.order_id NOT IN (SELECT order_id FROM clean_order_lines) ORDER BY order_id
