WITH per AS (
    SELECT f.carrier_id, count(*)::BIGINT AS total_orders, avg(lead_time_days) AS avg_lead_time, avg(delay_days) AS avg_delay,
        (sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost)) AS avg_shipping, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct
    FROM fact_orders f JOIN dim_carrier c ON f.carrier_id = c.carrier_id GROUP BY f.carrier_id),
ctr AS (SELECT *, quantile_cont(avg_shipping, 0.5) OVER () AS cost_center,
               quantile_cont(late_rate_pct, 0.5) OVER () AS rate_center FROM per)
SELECT ctr.carrier_id, c.carrier_name, c.carrier_type, total_orders, avg_lead_time, avg_delay, avg_shipping,
    late_rate_pct, cost_center, rate_center,
    CASE WHEN avg_shipping <= cost_center AND late_rate_pct <= rate_center THEN 'low cost, reliable'
         WHEN avg_shipping > cost_center AND late_rate_pct <= rate_center THEN 'high cost, reliable'
         WHEN avg_shipping <= cost_center AND late_rate_pct > rate_center THEN 'low cost, unreliable'
         ELSE 'high cost, unreliable' END AS quadrant
FROM ctr LEFT JOIN dim_carrier c USING (carrier_id) ORDER BY carrier_id
