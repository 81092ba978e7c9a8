SELECT c.carrier_name, c.carrier_type, round_even(((sum(f.shipping_cost::DECIMAL(18, 4))::DOUBLE / count(f.shipping_cost))) * 100.0, 0) / 100.0 AS avg_shipping_cost,
    round_even((avg(f.lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time_days, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct,
    round_even(((sum(f.shipping_cost::DECIMAL(18, 4))::DOUBLE / count(f.shipping_cost)) / nullif(round_even(((100.0::DOUBLE * (count(*) FILTER (WHERE is_late = 0)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0, 0.0)) * 10000.0, 0) / 10000.0 AS cost_per_pct_on_time
FROM fact_orders f JOIN dim_carrier c ON f.carrier_id = c.carrier_id
GROUP BY c.carrier_name, c.carrier_type ORDER BY late_rate_pct, carrier_name, carrier_type
