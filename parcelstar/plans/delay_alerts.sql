SELECT count(*) FILTER (WHERE is_late = 1 AND priority_level = 'Critical')::BIGINT AS critical_late_orders,
    coalesce(sum(is_late)::BIGINT, 0)::BIGINT AS late_orders, max(delay_days) AS max_delay_days,
    avg(delay_days) FILTER (WHERE is_late = 1) AS avg_delay_when_late,
    sum(order_value::DECIMAL(18, 4)) FILTER (WHERE is_late = 1)::DOUBLE AS late_revenue
FROM fact_orders
