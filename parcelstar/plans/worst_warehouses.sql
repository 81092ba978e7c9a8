SELECT w.warehouse_name, w.city, w.country, count(*)::BIGINT AS total_orders, round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct,
    round_even((avg(f.delay_days)) * 100.0, 0) / 100.0 AS avg_delay_days
FROM fact_orders f JOIN dim_warehouse w ON f.warehouse_id = w.warehouse_id
GROUP BY w.warehouse_name, w.city, w.country HAVING count(*) > 100
ORDER BY late_rate_pct DESC, warehouse_name, city, country
