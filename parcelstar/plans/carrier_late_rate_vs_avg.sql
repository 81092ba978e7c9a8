WITH per AS (SELECT carrier_id, count(*)::BIGINT AS total_orders, sum(is_late)::BIGINT AS late_orders FROM fact_orders GROUP BY carrier_id)
SELECT p.carrier_id, c.carrier_name, total_orders, (100.0::DOUBLE * (late_orders) / nullif((total_orders), 0)) AS late_rate_pct,
    (100.0::DOUBLE * (sum(late_orders) OVER ()) / nullif((sum(total_orders) OVER ()), 0)) AS pooled_late_rate_pct,
    (100.0::DOUBLE * (late_orders) / nullif((total_orders), 0)) - (100.0::DOUBLE * (sum(late_orders) OVER ()) / nullif((sum(total_orders) OVER ()), 0)) AS gap_points
FROM per p LEFT JOIN dim_carrier c USING (carrier_id) ORDER BY carrier_id
