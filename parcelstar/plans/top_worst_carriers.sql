WITH per AS (
    SELECT f.carrier_id, any_value(c.carrier_name) AS carrier_name, count(*)::BIGINT AS total_orders,
        round_even(((100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0))) * 100.0, 0) / 100.0 AS late_rate_pct
    FROM fact_orders f LEFT JOIN dim_carrier c USING (carrier_id) GROUP BY f.carrier_id),
sides AS (
    SELECT 'top' AS side, row_number() OVER (ORDER BY late_rate_pct, total_orders DESC, carrier_id)::INT AS position, * FROM per
    UNION ALL
    SELECT 'worst', row_number() OVER (ORDER BY late_rate_pct DESC, total_orders DESC, carrier_id)::INT, * FROM per)
SELECT side, position, carrier_id, carrier_name, late_rate_pct, total_orders FROM sides WHERE position <= 3
ORDER BY side DESC, position
