WITH per AS (
    SELECT carrier_id, count(*)::BIGINT AS total_orders, sum(is_late)::BIGINT AS late_orders FROM fact_orders GROUP BY carrier_id),
sh AS (SELECT *, (100.0::DOUBLE * (total_orders) / nullif((sum(total_orders) OVER ()), 0)) AS order_share_pct,
    (100.0::DOUBLE * (late_orders) / nullif((sum(late_orders) OVER ()), 0)) AS late_share_pct FROM per)
SELECT *, sum(late_share_pct) OVER (ORDER BY late_orders DESC, carrier_id NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_late_share_pct
FROM sh ORDER BY late_orders DESC, carrier_id NULLS FIRST
