SELECT l.product_id, count(*)::BIGINT AS total_lines, sum(l.quantity)::BIGINT AS total_quantity,
    round_even((sum(l.line_total::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS line_revenue, count(DISTINCT l.order_id)::BIGINT AS orders,
    count(DISTINCT l.order_id) FILTER (WHERE f.is_late = 1)::BIGINT AS late_orders,
    round_even(((100.0::DOUBLE * (count(DISTINCT l.order_id) FILTER (WHERE f.is_late = 1)) / nullif((count(DISTINCT l.order_id)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct
FROM clean_order_lines l JOIN fact_orders f ON l.order_id = f.order_id GROUP BY l.product_id ORDER BY product_id
