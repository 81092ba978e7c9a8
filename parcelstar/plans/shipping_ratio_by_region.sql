SELECT region, round_even((100.0::DOUBLE * (sum(shipping_cost_ratio::DECIMAL(18, 4))::DOUBLE / count(shipping_cost_ratio))) * 100.0, 0) / 100.0 AS avg_shipping_ratio_pct,
    round_even((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_shipping_cost, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_order_value,
    round_even(((100.0::DOUBLE * (sum(shipping_cost::DECIMAL(18, 4))::DOUBLE) / nullif((sum(order_value::DECIMAL(18, 4))::DOUBLE), 0))) * 100.0, 0) / 100.0 AS actual_ratio_pct
FROM fact_orders GROUP BY region ORDER BY actual_ratio_pct DESC NULLS LAST, region NULLS FIRST
