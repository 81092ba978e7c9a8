SELECT order_year, order_quarter, count(*)::BIGINT AS total_orders, sum(is_late)::BIGINT AS late_orders, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct,
    round_even((avg(delay_days) FILTER (WHERE is_late = 1)) * 100.0, 0) / 100.0 AS avg_delay_when_late
FROM fact_orders GROUP BY order_year, order_quarter ORDER BY order_year, order_quarter
