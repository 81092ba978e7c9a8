SELECT order_status, count(*)::BIGINT AS nb_orders, round_even(((100.0::DOUBLE * (count(*)) / nullif((sum(count(*)) OVER ()), 0))) * 100.0, 0) / 100.0 AS share_pct,
    round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue
FROM fact_orders GROUP BY order_status ORDER BY nb_orders DESC, order_status
