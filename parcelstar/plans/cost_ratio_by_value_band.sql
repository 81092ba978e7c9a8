SELECT CASE WHEN order_value < 100 THEN 'below 100' ELSE '100 and above' END AS value_band,
    count(*)::BIGINT AS total_orders, 100.0::DOUBLE * (sum(shipping_cost_ratio::DECIMAL(18, 4))::DOUBLE / count(shipping_cost_ratio)) AS avg_cost_ratio_pct
FROM fact_orders WHERE order_value IS NOT NULL GROUP BY 1 ORDER BY min(order_value)
