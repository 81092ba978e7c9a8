SELECT c.customer_segment, count(*)::BIGINT AS total_orders, count(DISTINCT f.customer_id)::BIGINT AS customers,
    round_even((sum(f.order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct, round_even((avg(f.lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time
FROM fact_orders f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_segment ORDER BY customer_segment NULLS FIRST
