WITH per AS (
    SELECT order_year_month, warehouse_id, count(*)::BIGINT AS total_orders, (100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0)) AS late_rate_pct
    FROM fact_orders GROUP BY order_year_month, warehouse_id),
r AS (SELECT *, row_number() OVER (PARTITION BY order_year_month
        ORDER BY late_rate_pct DESC, total_orders DESC, warehouse_id)::INT AS position FROM per)
SELECT order_year_month, position, warehouse_id, total_orders, late_rate_pct FROM r WHERE position <= 5
ORDER BY order_year_month, position
