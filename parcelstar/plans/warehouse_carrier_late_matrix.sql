WITH pairs AS (
    SELECT f.warehouse_id, f.carrier_id, count(*)::BIGINT AS total_orders, sum(f.is_late)::BIGINT AS late_orders
    FROM fact_orders f
    JOIN dim_warehouse w ON f.warehouse_id = w.warehouse_id
    JOIN dim_carrier c ON f.carrier_id = c.carrier_id
    GROUP BY f.warehouse_id, f.carrier_id)
SELECT p.warehouse_id, w.warehouse_name, p.carrier_id, c.carrier_name, total_orders, late_orders,
    (100.0::DOUBLE * (late_orders) / nullif((total_orders), 0)) AS late_rate_pct,
    (100.0::DOUBLE * (sum(late_orders) OVER (PARTITION BY p.warehouse_id)) / nullif((sum(total_orders) OVER (PARTITION BY p.warehouse_id)), 0)) AS warehouse_late_rate_pct,
    (100.0::DOUBLE * (late_orders) / nullif((total_orders), 0)) - (100.0::DOUBLE * (sum(late_orders) OVER (PARTITION BY p.warehouse_id)) / nullif((sum(total_orders) OVER (PARTITION BY p.warehouse_id)), 0)) AS gap_points
FROM pairs p JOIN dim_warehouse w ON p.warehouse_id = w.warehouse_id JOIN dim_carrier c ON p.carrier_id = c.carrier_id
ORDER BY p.warehouse_id, p.carrier_id
