SELECT region, count(*)::BIGINT AS total_orders, round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time_days,
    round_even(((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost))) * 100.0, 0) / 100.0 AS avg_shipping_cost, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue
FROM fact_orders GROUP BY region ORDER BY late_rate_pct DESC, region NULLS FIRST
