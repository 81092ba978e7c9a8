SELECT f.warehouse_id, any_value(w.warehouse_name) AS warehouse_name, any_value(w.city) AS city,
    any_value(w.country) AS country, count(*)::BIGINT AS total_orders, (100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0)) AS late_rate_pct, (sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost)) AS avg_shipping_cost,
    sum(order_value::DECIMAL(18, 4))::DOUBLE AS total_revenue, avg(lead_time_days) AS avg_lead_time,
    (SELECT avg(lead_time_days) FROM fact_orders) AS overall_avg_lead_time
FROM fact_orders f LEFT JOIN dim_warehouse w USING (warehouse_id) GROUP BY f.warehouse_id ORDER BY warehouse_id
