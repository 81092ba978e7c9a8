SELECT order_year_month, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue,
    round_even((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_shipping_cost, round_even(((100.0::DOUBLE * (sum(shipping_cost::DECIMAL(18, 4))::DOUBLE) / nullif((sum(order_value::DECIMAL(18, 4))::DOUBLE), 0))) * 100.0, 0) / 100.0 AS shipping_ratio_pct
FROM fact_orders GROUP BY order_year_month ORDER BY order_year_month
