SELECT f.carrier_id, any_value(c.carrier_name) AS carrier_name, order_year_month,
    count(*)::BIGINT AS total_orders, (100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0)) AS late_rate_pct
FROM fact_orders f LEFT JOIN dim_carrier c USING (carrier_id)
WHERE f.carrier_id IN ('CAR001', 'CAR003', 'CAR006') GROUP BY f.carrier_id, order_year_month ORDER BY 1, 3
