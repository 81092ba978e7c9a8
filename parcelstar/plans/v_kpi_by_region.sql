WITH per AS (
    SELECT region, country, count(*)::BIGINT AS total_orders, sum(order_value::DECIMAL(18, 4)) AS rev,
        round_even(((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost))) * 100.0, 0) / 100.0 AS avg_shipping_cost, round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time_days,
        round_even((avg(delay_days)) * 100.0, 0) / 100.0 AS avg_delay_days, sum(is_late)::BIGINT AS late_orders,
        round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct
    FROM fact_orders GROUP BY region, country)
SELECT region, country, total_orders, round_even((rev::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue, avg_shipping_cost, avg_lead_time_days,
    avg_delay_days, late_orders, late_rate_pct, round_even(((100.0::DOUBLE * (rev::DOUBLE) / nullif((sum(rev) OVER ()::DOUBLE), 0))) * 100.0, 0) / 100.0 AS revenue_share_pct
FROM per ORDER BY total_orders DESC, region, country
