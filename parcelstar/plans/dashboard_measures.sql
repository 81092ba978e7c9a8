SELECT order_year, count(*)::BIGINT AS total_orders,
    count(*) FILTER (WHERE order_status = 'Delivered')::BIGINT AS delivered_orders,
    count(*) FILTER (WHERE order_status = 'Cancelled')::BIGINT AS cancelled_orders,
    sum(total_items)::BIGINT AS total_items_shipped, sum(order_value::DECIMAL(18, 4))::DOUBLE AS total_revenue,
    sum(shipping_cost::DECIMAL(18, 4))::DOUBLE AS total_shipping_cost, (sum(order_value::DECIMAL(18, 4))::DOUBLE / count(order_value)) AS avg_order_value, (sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost)) AS avg_shipping_cost,
    coalesce((100.0::DOUBLE * (sum(shipping_cost::DECIMAL(18, 4))::DOUBLE) / nullif((sum(order_value::DECIMAL(18, 4))::DOUBLE), 0)), 0.0) AS shipping_cost_ratio_pct,
    sum(order_value::DECIMAL(18, 4)) FILTER (WHERE is_late = 1)::DOUBLE AS late_revenue,
    avg(lead_time_days) AS avg_lead_time_days, avg(delay_days) AS avg_delay_days,
    avg(delay_days) FILTER (WHERE is_late = 1) AS avg_delay_when_late, sum(is_late)::BIGINT AS late_orders_count,
    (100.0::DOUBLE * (count(*) FILTER (WHERE is_late = 0)) / nullif((count(*)), 0)) AS on_time_rate_pct, (100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0)) AS late_rate_pct,
    max(delay_days) AS max_delay_days
FROM fact_orders GROUP BY order_year ORDER BY order_year
