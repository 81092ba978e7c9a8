SELECT category AS main_category, count(*)::BIGINT AS total_orders, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue, round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time,
        round_even((avg(delay_days)) * 100.0, 0) / 100.0 AS avg_delay, sum(is_late)::BIGINT AS late_orders, (sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost)) AS avg_shipping,
        round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct
FROM fact_orders JOIN dim_product ON product_id = main_product_id WHERE category IS NOT NULL GROUP BY category ORDER BY late_rate_pct DESC, main_category
