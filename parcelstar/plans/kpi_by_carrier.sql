WITH per AS (
    SELECT carrier_id, count(*)::BIGINT AS total_orders, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue,
        round_even((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_shipping_cost, round_even(((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost))) * 100.0, 0) / 100.0 AS avg_shipping_cost,
        round_even((avg(lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time, round_even((avg(delay_days)) * 100.0, 0) / 100.0 AS avg_delay,
        sum(is_late)::BIGINT AS late_orders, coalesce(sum(total_items), 0)::BIGINT AS total_items,
        round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct
    FROM fact_orders GROUP BY carrier_id),
ranked AS (
    SELECT *, round_even(((100.0::DOUBLE * (total_revenue) / nullif((sum(total_revenue::DECIMAL(18, 4)) OVER ()::DOUBLE), 0))) * 100.0, 0) / 100.0 AS revenue_share_pct,
        floor(rank() OVER (ORDER BY total_orders DESC) + (count(*) OVER (PARTITION BY total_orders) - 1) / 2.0)::INT AS rank_by_volume, floor(rank() OVER (ORDER BY late_rate_pct) + (count(*) OVER (PARTITION BY late_rate_pct) - 1) / 2.0)::INT AS rank_by_laterate
    FROM per)
SELECT r.*, c.carrier_name, c.carrier_type, c.service_level
FROM ranked r LEFT JOIN dim_carrier c USING (carrier_id)
ORDER BY total_orders DESC, carrier_id
