SELECT 0 AS level, NULL::VARCHAR AS region, NULL::VARCHAR AS country, NULL::VARCHAR AS warehouse_id, count(*)::BIGINT AS total_orders, sum(is_late)::BIGINT AS late_orders, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct, round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue FROM fact_orders 
UNION ALL
SELECT 1 AS level, region, NULL::VARCHAR, NULL::VARCHAR, count(*)::BIGINT AS total_orders, sum(is_late)::BIGINT AS late_orders, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct, round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue FROM fact_orders GROUP BY region
UNION ALL
SELECT 2 AS level, region, country, NULL::VARCHAR, count(*)::BIGINT AS total_orders, sum(is_late)::BIGINT AS late_orders, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct, round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue FROM fact_orders GROUP BY region, country
UNION ALL
SELECT 3 AS level, region, country, warehouse_id, count(*)::BIGINT AS total_orders, sum(is_late)::BIGINT AS late_orders, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct, round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue FROM fact_orders GROUP BY region, country, warehouse_id
