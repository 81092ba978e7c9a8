SELECT w.warehouse_name, f.order_year_month, count(*)::BIGINT AS total_orders,
    sum(f.total_items)::BIGINT AS total_items_shipped
FROM fact_orders f JOIN dim_warehouse w ON f.warehouse_id = w.warehouse_id
GROUP BY w.warehouse_name, f.order_year_month ORDER BY order_year_month, warehouse_name
