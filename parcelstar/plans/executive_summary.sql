WITH head AS (
    SELECT count(*)::BIGINT AS total_orders, sum(order_value::DECIMAL(18, 4))::DOUBLE AS total_revenue, sum(shipping_cost::DECIMAL(18, 4))::DOUBLE AS total_shipping_cost,
        (sum(order_value::DECIMAL(18, 4))::DOUBLE / count(order_value)) AS avg_order_value, avg(lead_time_days) AS avg_lead_time,
        (100.0::DOUBLE * (count(*) FILTER (WHERE is_late = 0)) / nullif((count(*)), 0)) AS on_time_rate_pct, (100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0)) AS late_rate_pct,
        avg(delay_days) FILTER (WHERE is_late = 1) AS avg_delay_when_late,
        100.0::DOUBLE * (sum(shipping_cost_ratio::DECIMAL(18, 4))::DOUBLE / count(shipping_cost_ratio)) AS shipping_ratio_pct,
        coalesce(sum(order_value::DECIMAL(18, 4)) FILTER (WHERE is_late = 1)::DOUBLE, 0.0) AS revenue_at_risk
    FROM fact_orders),
carriers AS (
    SELECT a.carrier_id, any_value(c.carrier_name) AS carrier_name, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS rate
    FROM fact_orders a JOIN dim_carrier c ON a.carrier_id = c.carrier_id GROUP BY a.carrier_id),
regions AS (SELECT region, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS rate FROM fact_orders GROUP BY region)
SELECT total_orders, total_revenue, total_shipping_cost, avg_order_value, avg_lead_time, on_time_rate_pct,
    late_rate_pct, avg_delay_when_late, shipping_ratio_pct,
    (SELECT carrier_name FROM carriers ORDER BY rate, carrier_id LIMIT 1) AS best_carrier,
    (SELECT carrier_name FROM carriers ORDER BY rate DESC, carrier_id DESC LIMIT 1) AS worst_carrier,
    (SELECT avg(rate) FROM carriers) AS mean_carrier_late_rate_pct,
    (SELECT region FROM regions ORDER BY rate DESC, region NULLS FIRST LIMIT 1) AS worst_region,
    revenue_at_risk, (100.0::DOUBLE * (revenue_at_risk) / nullif((total_revenue), 0)) AS revenue_at_risk_pct
FROM head
