SELECT w.warehouse_name, strftime(make_date(2000, f.order_month, 1), '%b') AS month_abbr,
    count(*)::BIGINT AS total_orders, (100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0)) AS late_rate_pct
FROM fact_orders f JOIN dim_warehouse w ON f.warehouse_id = w.warehouse_id
GROUP BY w.warehouse_name, f.order_month ORDER BY warehouse_name, f.order_month
