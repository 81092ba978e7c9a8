SELECT f.order_id, f.order_date, f.country, f.region, c.carrier_name, w.warehouse_name, f.priority_level,
    f.delay_days, f.order_value, f.order_status
FROM fact_orders f JOIN dim_carrier c ON f.carrier_id = c.carrier_id
LEFT JOIN dim_warehouse w ON f.warehouse_id = w.warehouse_id
WHERE c.carrier_name IN ('Tidewell Shipping') AND f.priority_level IN ('Critical')
