SELECT priority_level, round_even((coalesce(sum(order_value::DECIMAL(18, 4)) FILTER (WHERE is_late = 1), 0)::DOUBLE) * 100.0, 0) / 100.0 AS late_revenue, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue,
    round_even(((100.0::DOUBLE * (coalesce(sum(order_value::DECIMAL(18, 4)) FILTER (WHERE is_late = 1), 0)::DOUBLE) / nullif((sum(order_value::DECIMAL(18, 4))::DOUBLE), 0))) * 100.0, 0) / 100.0 AS late_revenue_pct
FROM fact_orders GROUP BY priority_level ORDER BY late_revenue DESC, priority_level
