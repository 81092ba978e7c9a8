SELECT f.warehouse_id, any_value(w.warehouse_name) AS warehouse_name, any_value(w.city) AS city,
    any_value(w.region) AS region, any_value(w.country) AS country, count(*)::BIGINT AS total_orders,
    round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue, round_even(((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost))) * 100.0, 0) / 100.0 AS avg_shipping_cost,
    round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time_days, round_even((avg(delay_days)) * 100.0, 0) / 100.0 AS avg_delay_days,
    sum(is_late)::BIGINT AS late_orders, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct,
    sum(total_items)::BIGINT AS total_items_shipped
FROM fact_orders f LEFT JOIN dim_warehouse w USING (warehouse_id)
GROUP BY f.warehouse_id ORDER BY total_orders DESC, warehouse_id
