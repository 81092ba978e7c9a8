SELECT c.carrier_type, c.service_level, count(*)::BIGINT AS total_orders,
    round_even(((sum(f.shipping_cost::DECIMAL(18, 4))::DOUBLE / count(f.shipping_cost))) * 100.0, 0) / 100.0 AS avg_shipping_cost, round_even((avg(f.lead_time_days)) * 100.0, 0) / 100.0 AS avg_lead_time, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct
FROM fact_orders f JOIN dim_carrier c ON f.carrier_id = c.carrier_id
GROUP BY c.carrier_type, c.service_level ORDER BY carrier_type, service_level
