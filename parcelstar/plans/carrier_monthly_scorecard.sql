WITH per AS (
    SELECT carrier_id, order_year, order_month, order_year_month, count(*)::BIGINT AS total_orders, (100.0::DOUBLE * (sum(is_late)) / nullif((count(*)), 0)) AS rate,
        round_even(((sum(shipping_cost::DECIMAL(18, 4))::DOUBLE / count(shipping_cost))) * 100.0, 0) / 100.0 AS avg_shipping_cost, round_even((sum(order_value::DECIMAL(18, 4))::DOUBLE) * 100.0, 0) / 100.0 AS total_revenue
    FROM fact_orders GROUP BY carrier_id, order_year, order_month, order_year_month),
prev AS (
    SELECT a.*, coalesce(b.total_orders, 0)::BIGINT AS previous_orders FROM per a LEFT JOIN per b
    ON a.carrier_id = b.carrier_id AND b.order_year * 12 + b.order_month = a.order_year * 12 + a.order_month - 1)
SELECT carrier_id, order_year_month, total_orders, round_even((rate) * 100.0, 0) / 100.0 AS late_rate_pct, avg_shipping_cost, total_revenue,
    previous_orders, round_even((100.0::DOUBLE * (total_orders::DOUBLE / nullif(previous_orders, 0) - 1.0)) * 100.0, 0) / 100.0 AS mom_orders_growth_pct,
    CASE WHEN rate >= 25 THEN 'CRITICAL' WHEN rate >= 15 THEN 'WARNING' ELSE 'NORMAL' END AS late_rate_status
FROM prev ORDER BY carrier_id, order_year_month
