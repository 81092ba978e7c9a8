SELECT carrier_id, count(*)::BIGINT AS total_orders,
    quantile_cont(lead_time_days, 0.5)::DOUBLE AS p50, quantile_cont(lead_time_days, 0.9)::DOUBLE AS p90,
    quantile_cont(lead_time_days, 0.95)::DOUBLE AS p95
FROM fact_orders GROUP BY carrier_id ORDER BY carrier_id
