WITH per AS (SELECT warehouse_id, count(*)::BIGINT AS total_orders FROM fact_orders GROUP BY warehouse_id)
SELECT p.warehouse_id, w.warehouse_name, total_orders, dense_rank() OVER (ORDER BY total_orders DESC)::INT AS volume_rank
FROM per p LEFT JOIN dim_warehouse w USING (warehouse_id) ORDER BY volume_rank, warehouse_id
