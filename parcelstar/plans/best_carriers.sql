SELECT carrier_id, carrier_name, late_rate_pct, avg_lead_time_days, total_orders
FROM (WITH per AS (
    SELECT carrier_id, count(*)::BIGINT AS total_orders, sum(order_value::DECIMAL(18, 4)) AS rev,
        round_even((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_shipping_cost, round_even(((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost))) * 100.0, 0) / 100.0 AS avg_shipping_cost,
        round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time_days, round_even((avg(delay_days)) * 100.0, 0) / 100.0 AS avg_delay_days,
        sum(is_late)::BIGINT AS late_orders, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct,
        round_even((avg(delay_days) FILTER (WHERE is_late = 1)) * 100.0, 0) / 100.0 AS avg_delay_when_late,
        sum(total_items)::BIGINT AS total_items
    FROM fact_orders GROUP BY carrier_id)
SELECT p.carrier_id, c.carrier_name, c.carrier_type, c.service_level, total_orders,
    round_even((rev::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue, total_shipping_cost, avg_shipping_cost, avg_lead_time_days,
    avg_delay_days, late_orders, late_rate_pct, avg_delay_when_late, total_items,
    round_even(((100.0::DOUBLE * (rev::DOUBLE) / nullif((sum(rev) OVER ()::DOUBLE), 0))) * 100.0, 0) / 100.0 AS revenue_share_pct
FROM per p LEFT JOIN dim_carrier c USING (carrier_id) ) ORDER BY late_rate_pct, carrier_id LIMIT 3
