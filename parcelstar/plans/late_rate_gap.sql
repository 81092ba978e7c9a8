WITH per AS (
    SELECT c.service_level, count(*)::BIGINT AS total_orders, sum(is_late)::BIGINT AS late_orders
    FROM fact_orders f JOIN dim_carrier c ON f.carrier_id = c.carrier_id GROUP BY c.service_level)
SELECT *, (100.0::DOUBLE * (late_orders) / nullif((total_orders), 0)) AS late_rate_pct,
    (100.0::DOUBLE * (late_orders) / nullif((total_orders), 0)) - (100.0::DOUBLE * (sum(late_orders) OVER ()) / nullif((sum(total_orders) OVER ()), 0)) AS gap_points
FROM per ORDER BY service_level
