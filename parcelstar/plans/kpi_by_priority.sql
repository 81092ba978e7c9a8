SELECT priority_level, count(*)::BIGINT AS total_orders, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue, round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time,
        round_even((avg(delay_days)) * 100.0, 0) / 100.0 AS avg_delay, sum(is_late)::BIGINT AS late_orders, (sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost)) AS avg_shipping,
        round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct,
    round_even(((100.0::DOUBLE * (count(*)) / nullif((sum(count(*)) OVER ()), 0))) * 100.0, 0) / 100.0 AS share_pct
FROM fact_orders GROUP BY priority_level
ORDER BY CASE priority_level WHEN 'Standard' THEN 1 WHEN 'High' THEN 2 WHEN 'Critical' THEN 3 ELSE 4 END, priority_level
