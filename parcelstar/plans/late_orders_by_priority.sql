SELECT priority_level, count(*)::BIGINT AS late_orders, round_even((avg(delay_days)) * 100.0, 0) / 100.0 AS avg_delay_days,
    max(delay_days) AS max_delay_days, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS revenue_at_risk
FROM fact_orders WHERE is_late = 1 GROUP BY priority_level ORDER BY avg_delay_days DESC, priority_level
