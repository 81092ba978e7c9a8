WITH per AS (
    SELECT region, country, count(*)::BIGINT AS total_orders, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue,
        round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time, round_even((avg(delay_days)) * 100.0, 0) / 100.0 AS avg_delay, sum(is_late)::BIGINT AS late_orders,
        round_even(((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost))) * 100.0, 0) / 100.0 AS avg_shipping, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct
    FROM fact_orders WHERE region IS NOT NULL AND country IS NOT NULL GROUP BY region, country)
SELECT *, round_even(((100.0::DOUBLE * (total_revenue) / nullif((sum(total_revenue::DECIMAL(18, 4)) OVER ()::DOUBLE), 0))) * 100.0, 0) / 100.0 AS revenue_share_pct
FROM per ORDER BY total_orders DESC, region, country
