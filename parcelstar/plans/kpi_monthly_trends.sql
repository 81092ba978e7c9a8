WITH per AS (
    SELECT order_year, order_month, order_year_month, count(*)::BIGINT AS total_orders, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue,
        round_even((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_shipping, round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time,
        round_even((avg(delay_days)) * 100.0, 0) / 100.0 AS avg_delay, sum(is_late)::BIGINT AS late_orders,
        coalesce(sum(total_items), 0)::BIGINT AS total_items, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct
    FROM fact_orders GROUP BY order_year, order_month, order_year_month)
SELECT *, round_even((100.0::DOUBLE * (total_orders::DOUBLE / nullif(lag(total_orders) OVER (ORDER BY order_year, order_month), 0) - 1.0)) * 100.0, 0) / 100.0 AS mom_orders_growth,
    round_even((100.0::DOUBLE * (total_revenue::DOUBLE / nullif(lag(total_revenue) OVER (ORDER BY order_year, order_month), 0) - 1.0)) * 100.0, 0) / 100.0 AS mom_revenue_growth
FROM per ORDER BY order_year, order_month
