SELECT order_year_month, total_orders, total_revenue, late_rate_pct, avg_lead_time_days
FROM (SELECT order_year, order_month, order_year_month, count(*)::BIGINT AS total_orders, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue,
    round_even((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_shipping_cost, round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time_days,
    round_even((avg(delay_days)) * 100.0, 0) / 100.0 AS avg_delay_days, sum(is_late)::BIGINT AS late_orders,
    round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct, sum(total_items)::BIGINT AS total_items
FROM fact_orders GROUP BY order_year, order_month, order_year_month
) ORDER BY order_year_month
