SELECT count(*)::BIGINT AS total_orders,
    count(*) FILTER (WHERE order_status = 'Delivered')::BIGINT AS total_delivered,
    round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue, round_even((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_shipping_cost,
    round_even(((sum(order_value::DECIMAL(18, 4))::DOUBLE / count(order_value))) * 100.0, 0) / 100.0 AS avg_order_value, round_even(((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost))) * 100.0, 0) / 100.0 AS avg_shipping_cost,
    round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time_days, round_even((avg(delay_days)) * 100.0, 0) / 100.0 AS avg_delay_days,
    round_even(((100.0::DOUBLE * (count(*) FILTER (WHERE is_late = 0)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS on_time_delivery_rate_pct,
    sum(is_late)::BIGINT AS late_orders_count, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_orders_pct,
    coalesce(round_even((avg(delay_days) FILTER (WHERE is_late = 1)) * 100.0, 0) / 100.0, 0.0) AS avg_delay_when_late_days,
    round_even(((sum(shipping_cost_ratio::DECIMAL(18, 4))::DOUBLE / count(shipping_cost_ratio))) * 10000.0, 0) / 10000.0 AS avg_shipping_cost_ratio,
    coalesce(sum(total_items), 0)::BIGINT AS total_items_shipped
FROM fact_orders
