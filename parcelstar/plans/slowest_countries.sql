SELECT country, region, count(*)::BIGINT AS total_orders, round_even((avg(lead_time_days)) * 10.0, 0) / 10.0 AS avg_lead_time_days,
    round_even((avg(delay_days)) * 10.0, 0) / 10.0 AS avg_delay_days, round_even(((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost))) * 100.0, 0) / 100.0 AS avg_shipping_cost
FROM fact_orders GROUP BY country, region HAVING count(*) > 50
ORDER BY avg_lead_time_days DESC, country NULLS FIRST, region NULLS FIRST LIMIT 15
