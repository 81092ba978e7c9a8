SELECT priority_level, count(*)::BIGINT AS total_orders, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue,
    round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time_days, round_even((avg(delay_days)) * 100.0, 0) / 100.0 AS avg_delay_days,
    sum(is_late)::BIGINT AS late_orders, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct,
    round_even(((100.0::DOUBLE * (count(*)) / nullif((sum(count(*)) OVER ()), 0))) * 100.0, 0) / 100.0 AS share_pct
FROM fact_orders GROUP BY priority_level
